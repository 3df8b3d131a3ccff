"""Counts that describe the make-up of a text, computed within its row by SQL functions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import TEXT_SQL
from chainage.llm.words import split_words_sql


def compute_text_statistics(docs: DataFrame, carried: Mapping[str, str]) -> DataFrame:
    """Per row: the ``carried`` columns (name to SQL), and these counts over the whole text.

    ``n_words``, and ``word_chars`` in them; ``n_symbols`` of ``#*$%&|<>``; ``n_capitals``; ``n_nonletters``
    in words; ``n_lines`` with a word, and ``n_dup_lines`` equal to an earlier one; ``n_repeat_words``, which
    lie in a window of three words that the text has more than once. A null text is empty.

    Store the result before filtering it: a filter would be pushed into the array functions.
    """
    steps = [
        dict(
            words=split_words_sql("text"),
            lines=r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        ),
        dict(
            n_words="size(words)",
            n_lines="size(lines)",
            n_dup_lines="size(lines) - size(array_distinct(lines))",
            joined="concat_ws('', words)",
            # Sorting brings equal windows together, in time that suits texts of any length.
            windows="""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                (word, at) -> named_struct('key', xxhash64(word, words[at + 1], words[at + 2]), 'start', at)))""",
        ),
        dict(
            n_words="n_words",
            n_lines="n_lines",
            n_dup_lines="n_dup_lines",
            word_chars="length(joined)",
            n_symbols="regexp_count(joined, '[#*$%&|<>]')",
            n_capitals=r"regexp_count(joined, r'\p{Lu}')",
            n_nonletters=r"regexp_count(joined, r'[^\p{L}\p{M}]')",
            repeats="""sort_array(filter(windows,
                (own, at) -> own.key = get(windows, at - 1).key OR own.key = get(windows, at + 1).key).start)""",
        ),
    ]
    rows = docs.select(*aliased_columns(carried, text=TEXT_SQL))
    for step in steps:
        rows = rows.select(*carried, *aliased_columns(step))
    counts = {name: f"bigint({name})" for name in steps[-1] if name != "repeats"}
    newly_covered = (
        "transform(repeats, (start, at) -> least(3, start - get(repeats, at - 1)))"
    )
    return rows.select(
        *carried,
        *aliased_columns(
            counts,
            n_repeat_words=f"aggregate({newly_covered}, 0L, (sum, n) -> sum + n)",
        ),
    )
