"""Corpus-wide frequency and first-occurrence lookups for word windows.

A corpus has as many windows as words, too many to shuffle as individual rows with their positions.
Instead, documents are partitioned into *blocks* of a few megabytes, and window keys into the same number
of *buckets*. Each block sends each bucket one packet of distinct keys. The bucket responds in request
order, so neither requests nor responses need to carry positions.

With very many blocks, packets would outnumber keys, so each sender is limited to ``FAN_OUT`` receivers.
Intermediate *relays* each aggregate one key range from that many senders, forward the merged request, and
route the responses back. Block, relay and bucket sizes are therefore independent of corpus size, and the
packet count grows linearly with it.

Keys are deduplicated within each block and relay, so a very frequent window does not skew its bucket.
Blocks and packets are independent of input row order, so a retried task sends and expects the same packets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import (
    to_binary_array,
    flatten_binary_array,
    store,
    ship_package,
)

# A task needs about 40 times the block's text size in memory.
BLOCK_BYTES = 4 << 20

# Packets go directly to the buckets for up to 16 GB of text, and through one relay for up to 64 TB.
FAN_OUT = 4096

_QUESTIONS = "block long, bucket long, keys binary, facts binary"
_ANSWERS = "block long, bucket long, answers binary"
_CLAIM = np.dtype([("check", np.uint64), ("owner", np.int64), ("lot", np.int64)])
_GRADES_PER_DOUBLING = 4
_LAST_ID = np.iinfo(np.int64).max
_LOT = "xxhash64(doc_id, text)"


class _Routes(NamedTuple):
    """Routing plan in which packets take ``hops`` shuffles, each splitting the sender's key range ``fan`` ways."""

    fan: int
    hops: int

    @classmethod
    def between(cls, num_blocks: int) -> "_Routes":
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_blocks)
        return cls(next(fan for fan in count(1) if fan**hops >= num_blocks), hops)

    def key_type(self, hop: int) -> np.dtype:
        """Return the key dtype for ``hop``. The high 32 bits select the bucket, so the last hop omits them."""
        return np.dtype(np.uint32 if hop == self.hops else np.uint64)

    def packets(
        self, hop: int, sender: int, keys: np.ndarray, facts: np.ndarray
    ) -> pa.Table:
        """Range-partition the sorted ``keys`` and their ``facts`` across the sender's receivers for this hop."""
        num_ranges = self.fan**hop
        receivers = (
            sender
            - sender % num_ranges
            + (((keys >> 32) * np.uint64(num_ranges)) >> 32).astype(np.int64)
        )
        offsets = np.append(np.flatnonzero(np.diff(receivers, prepend=-1)), len(keys))
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, sender),
                "bucket": receivers[offsets[:-1]],
                "keys": to_binary_array(keys.astype(self.key_type(hop)), offsets),
                "facts": to_binary_array(facts, offsets),
            }
        )


@dataclass(frozen=True)
class DocumentBlock:
    """One block of documents, sorted by id and ``lot`` (row hash), with the responses to its last request."""

    docs: pa.Table
    replies: pa.Table | None
    routes: _Routes

    def ask_frequency(
        self, keys: np.ndarray, counts: np.ndarray, memo: bytes = b""
    ) -> pa.Table:
        """Build a corpus frequency request from the sorted, distinct ``keys`` and their local ``counts``.

        Responses are log-scale: 0 for a key that occurs once, plus four for each doubling. Keys are
        truncated, so collisions may overestimate a frequency, but all blocks get the same value for a key.
        """
        return self._packets(keys, counts.astype(np.uint32), memo)

    def ask_precedence(
        self,
        keys: np.ndarray,
        checksums: np.ndarray,
        rows: np.ndarray,
        memo: bytes = b"",
    ) -> pa.Table:
        """Build a first-occurrence request for the sorted ``keys``, found in the documents at ``rows``.

        The response is 1 where the key has an earlier occurrence. Occurrences are ordered by id (nulls last),
        then by ``lot``. ``checksums`` extend each key by 64 bits, which makes collisions negligible.
        """
        doc_ids = self.docs["doc_id"].fill_null(_LAST_ID).to_numpy()
        row_hashes = self.docs["lot"].to_numpy()
        return self._packets(
            keys,
            np.rec.fromarrays(
                [checksums, doc_ids[rows], row_hashes[rows]], dtype=_CLAIM
            ),
            memo,
        )

    def answers(self) -> np.ndarray:
        """Return one response byte per requested key."""
        return _decode_responses(self.replies)

    def memo(self) -> bytes:
        """Return the state that this block attached to its last request."""
        return b"".join(
            self.replies.filter(pc.field("bucket") < 0)["answers"].to_pylist()
        )

    def _packets(self, keys: np.ndarray, facts: np.ndarray, memo: bytes) -> pa.Table:
        block_id = self.docs["block"][0].as_py()
        memo_packet = pa.table(
            {
                "block": [block_id],
                "bucket": [-1 - block_id],
                "keys": [b""],
                "facts": [memo],
            }
        )
        return pa.concat_tables(
            [self.routes.packets(1, block_id, keys, facts), memo_packet]
        )


class BlockedCorpus:
    """Documents with ``doc_id`` and non-null ``text``, hash-partitioned into blocks.

    The methods build a single query plan in which every pass over the blocks reuses the same text shuffle.
    The ``lot`` column is a hash of the row's id and text. Results do not depend on ``block_bytes``.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        ship_package(docs.sparkSession)
        row_sizes = docs.select(
            *aliased_columns(lot=_LOT, bytes="octet_length(text) + 16L")
        )
        hash_sizes = row_sizes.groupBy("lot").agg(
            *aliased_columns(size="sum(bytes)", repeated="sum(bytes) - max(bytes)")
        )
        total_bytes, max_duplicate_bytes = hash_sizes.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(max(repeated), 0)"
        ).first()
        block_bytes = block_bytes or BLOCK_BYTES
        num_blocks = max(
            total_bytes // block_bytes + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._routes = _Routes.between(num_blocks)
        hashed = docs.select("*", *aliased_columns(lot=_LOT, draw=_LOT))
        if max_duplicate_bytes > block_bytes:
            hashed = _salt_repeated_rows(
                hashed, hash_sizes.filter(F.col("repeated") > block_bytes)
            )
        self._docs = hashed.select(
            *docs.columns, "lot", *aliased_columns(block=f"pmod(draw, {num_blocks})")
        ).repartition("block")

    def frequencies(
        self,
        build_request: Callable[[DocumentBlock], pa.Table],
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Resolve each block's ``DocumentBlock.ask_frequency`` request, built using any earlier ``responses``."""
        return _answered(
            self.visit(build_request, _QUESTIONS, responses), _FREQUENCY, self._routes
        )

    def precedences(
        self,
        build_request: Callable[[DocumentBlock], pa.Table],
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Resolve each block's ``DocumentBlock.ask_precedence`` request, built using any earlier ``responses``."""
        return _answered(
            self.visit(build_request, _QUESTIONS, responses), _PRECEDENCE, self._routes
        )

    def visit(
        self,
        func: Callable[[DocumentBlock], pa.Table],
        schema: str | StructType,
        responses: DataFrame | None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with the ``responses`` to its last request."""
        routes = self._routes

        def process_block(docs, block_responses):
            return func(
                DocumentBlock(
                    docs.sort_by([("doc_id", "ascending"), ("lot", "ascending")]),
                    block_responses,
                    routes,
                )
            )

        blocks = self._docs.toDF(*self._docs.columns).groupBy("block")
        if responses is None:
            return blocks.applyInArrow(lambda docs: process_block(docs, None), schema)
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _salt_repeated_rows(docs: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Salt the partition key ``draw`` of rows that are duplicated often enough to overflow a block.

    There are fewer ``skewed_hashes`` than blocks, so they can be broadcast. Duplicates differ only by
    position, so the salted rows are materialized to keep them stable across task retries.
    """
    hot_keys = F.broadcast(store(skewed_hashes.select("lot"), "crowded-lots"))
    salted = docs.join(hot_keys, "lot", "left_semi").withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    )
    return docs.join(hot_keys, "lot", "left_anti").unionByName(store(salted, "copies"))


class _MergedKeys(NamedTuple):
    """Distinct ``keys`` and merged ``facts``, with each input key's index (``number``) and minimum response (``least``)."""

    keys: np.ndarray
    facts: np.ndarray
    number: np.ndarray
    least: np.ndarray


class _KeyAggregation(NamedTuple):
    """A per-key aggregation: ``merge`` combines values, and ``verdict`` maps the global result to a response."""

    fact_type: np.dtype
    merge: Callable[[np.ndarray, np.ndarray], _MergedKeys]
    verdict: Callable[[np.ndarray], np.ndarray]


def _merge_counts(keys: np.ndarray, counts: np.ndarray) -> _MergedKeys:
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, counts), np.iinfo(np.uint32).max)
    return _MergedKeys(
        distinct_keys, totals.astype(np.uint32), inverse, np.zeros(len(keys), bool)
    )


def _merge_first_occurrences(keys: np.ndarray, claims: np.ndarray) -> _MergedKeys:
    order = np.lexsort((claims["lot"], claims["owner"], claims["check"], keys))
    is_duplicate = np.zeros(len(keys), bool)
    inverse = np.empty(len(keys), np.int64)
    is_duplicate[order[1:]] = (np.diff(keys[order]) == 0) & (
        np.diff(claims["check"][order]) == 0
    )
    inverse[order] = np.cumsum(~is_duplicate[order]) - 1
    first_indices = order[~is_duplicate[order]]
    return _MergedKeys(
        keys[first_indices], claims[first_indices], inverse, is_duplicate
    )


_FREQUENCY = _KeyAggregation(
    np.dtype(np.uint32),
    _merge_counts,
    lambda counts: _GRADES_PER_DOUBLING * np.log2(counts),
)
_PRECEDENCE = _KeyAggregation(
    _CLAIM, _merge_first_occurrences, lambda claims: np.zeros(len(claims))
)


def _answered(
    packets: DataFrame, question: _KeyAggregation, routes: _Routes, hop: int = 1
) -> DataFrame:
    """Return the responses to one hop's ``packets``. Here ``block`` is the requester and ``bucket`` the responder."""

    def merge_requests(requests: pa.Table) -> tuple[_MergedKeys, np.ndarray]:
        (keys, offsets), (facts, _) = (
            flatten_binary_array(requests[name].combine_chunks())
            for name in ("keys", "facts")
        )
        key_type = routes.key_type(hop)
        return (
            question.merge(keys.view(key_type), facts.view(question.fact_type)),
            offsets // key_type.itemsize,
        )

    def forward_requests(requests):
        relay_id = requests["bucket"][0].as_py()
        return (
            routes.packets(hop + 1, relay_id, *merge_requests(requests)[0][:2])
            if relay_id >= 0
            else requests[:0]
        )

    def build_responses(requests, responses):
        requests = requests.sort_by("block")
        payloads = requests["facts"].combine_chunks()
        if requests["bucket"][0].as_py() >= 0:
            merged, offsets = merge_requests(requests)
            results = (
                question.verdict(merged.facts)
                if responses is None
                else _decode_responses(responses)
            )
            payloads = to_binary_array(
                np.maximum(results.astype(np.uint8)[merged.number], merged.least),
                offsets,
            )
        return requests.select(["block", "bucket"]).append_column("answers", payloads)

    if hop == routes.hops:
        return packets.groupBy("bucket").applyInArrow(
            lambda requests: build_responses(requests, None), _ANSWERS
        )
    relay_packets = packets.repartition("bucket")
    responses = _answered(
        relay_packets.groupBy("bucket").applyInArrow(forward_requests, _QUESTIONS),
        question,
        routes,
        hop + 1,
    )
    relays = relay_packets.toDF(*relay_packets.columns).groupBy("bucket")
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        build_responses, _ANSWERS
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    bucket_responses = responses.filter(pc.field("bucket") >= 0).sort_by("bucket")
    return np.frombuffer(b"".join(bucket_responses["answers"].to_pylist()), np.uint8)
