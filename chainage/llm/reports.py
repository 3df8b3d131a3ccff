"""Entry points that run the corpus operators with production settings on the tables in a data folder.

Large outputs such as texts and token ids are hashed so that two runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.byte_pairs import round_trip
from chainage.llm.compression_classifier import train_classifier
from chainage.llm.documents import read_table
from chainage.llm.embedding_dedup import cluster_embeddings
from chainage.llm.identifiers import SEED_KINDS
from chainage.llm.importance_resampling import rank_by_importance
from chainage.llm.jaccard_join import jaccard_join
from chainage.llm.neighbours import find_nearest_neighbours
from chainage.llm.packing import pack_texts
from chainage.llm.personal_data import LEARNED, find_personal_data
from chainage.llm.quality_rules import evaluate_quality
from chainage.llm.sharding import ShardingConfig, assign_shards
from chainage.llm.substring_dedup import dedup_substrings
from chainage.llm.token_counts import count_tokens
from chainage.llm.vocabulary import load_vocabulary
from chainage.llm.words import split_words_sql

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
GOOD_SCORE = 0.7
TOKEN_LIMIT = 512
NEIGHBOURS = 20
QUERY_EVERY = 20

_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a hash of the pattern-matched spans."""

    def serialize_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in SEED_KINDS
    }
    pattern_spans = serialize_spans_sql(
        f"filter(spans, span -> span.kind != '{LEARNED}')"
    )
    spans_df = find_personal_data(read_table(spark, folder, "documents")).spans
    return spans_df.select(
        "doc_id",
        *aliased_columns(
            counts,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=serialize_spans_sql("spans"),
        ),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality. A quarter of the ids is held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT ({_HELD_OUT})")
        .selectExpr("doc_id", "quality AS label")
    )
    scores = train_classifier(docs, labels).score(docs)
    predicted = f"int(score >= {GOOD_SCORE}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", predicted, "margin"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return jaccard_join(read_table(spark, folder, "documents")).classes


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    tokens = round_trip(
        read_table(spark, folder, "documents"), load_vocabulary(ENCODING_VOCABULARY)
    )
    return tokens.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), load_vocabulary(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ``NEIGHBOURS`` nearest neighbours of each vector whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    return dedup_substrings(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {split_words_sql('kept_text')}), 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return pack_texts(
        read_table(spark, folder, "documents"), load_vocabulary(COUNTING_VOCABULARY)
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, using 16 shards that can be pruned by language, source and length."""
    config = ShardingConfig()
    law = f"'{config.law}' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    assignments = assign_shards(read_table(spark, folder, "documents"), config)
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard, "curve_index"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether it is retained."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if in the 10% sample."""
    return rank_by_importance(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
