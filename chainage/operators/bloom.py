"""A Bloom filter in SQL, used to pre-filter rows before a join whose other side is too large to broadcast.

All bits for a key are in one 64-bit word (Putze et al., WEA 2007), so a membership test is one lookup. The filter
is built on the executors as a table of pages of words, and is probed with a broadcast join on the page number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.session import materialize

BITS_PER_KEY = 12

# 128 MB. The false positive rate is about 1% with 90 million keys, and below 50% with 700 million.
MAX_BITS = 1 << 30

_WORD_BITS = _PAGE_WORDS = 64


class BloomFilter:
    """A Bloom filter of the SQL expressions ``key`` evaluated over ``rows``, sized for at most ``count`` keys."""

    def __init__(
        self, rows: DataFrame, key: Sequence[str], count: int, max_bits: int = MAX_BITS
    ):
        num_pages = max(
            min(count * BITS_PER_KEY, max_bits) // (_WORD_BITS * _PAGE_WORDS), 1
        )
        self._words = num_pages * _PAGE_WORDS
        self._marks = min(max(self._words * _WORD_BITS // max(2 * count, 1), 1), 5)
        dense_words_sql = f"transform(sequence(0L, {_PAGE_WORDS - 1}), place -> coalesce(filled[place], 0L))"
        self.pages = materialize(
            rows.groupBy(*aliased_columns(word=self._word(key)))
            .agg(*aliased_columns(bits=f"bit_or({self._mask(key)})"))
            .groupBy(*aliased_columns(_page=f"word div {_PAGE_WORDS}"))
            .agg(
                *aliased_columns(
                    filled=f"map_from_entries(collect_list(struct(word % {_PAGE_WORDS}, bits)))"
                )
            )
            .select("_page", *aliased_columns(_words=dense_words_sql))
        )

    def divide(
        self, rows: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. ``key`` must have the filter's key types."""
        word_index = self._word(key)
        mask = self._mask(key)
        might_contain = F.expr(
            f"_page = {word_index} div {_PAGE_WORDS} AND ~_words[int({word_index} % {_PAGE_WORDS})] & {mask} = 0"
        )
        candidates_df, unmatched_df = (
            rows.join(F.broadcast(self.pages), might_contain, how)
            for how in ("left_semi", "left_anti")
        )
        return candidates_df, unmatched_df

    def _word(self, key: Sequence[str]) -> str:
        return f"pmod(xxhash64({', '.join(key)}), {self._words})"

    def _mask(self, key: Sequence[str]) -> str:
        """Return SQL for the key's bitmask. Each position takes six bits of a second hash, as shifts use only the low six."""
        bit_exprs = (
            f"shiftleft(1L, shiftright(hash({', '.join(key)}), {6 * i}))"
            for i in range(self._marks)
        )
        return f"({' | '.join(bit_exprs)})"
