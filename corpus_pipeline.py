"""Filter, deduplicate, mask and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one and is checkpointed to shared storage before the next
starts, so losing an executor only reruns a few tasks of one stage.

Every stage processes texts of any length without truncation and returns an empty result for empty input.
Extra columns, regardless of name, pass through unchanged in all stages except the last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chainage.llm.documents import read_table
from chainage.llm.jaccard_join import drop_near_duplicates
from chainage.llm.packing import pack_texts
from chainage.llm.personal_data import mask_personal_data
from chainage.llm.quality_rules import drop_outliers
from chainage.llm.reports import COUNTING_VOCABULARY
from chainage.llm.runtime import store
from chainage.llm.substring_dedup import remove_duplicate_passages
from chainage.llm.vocabulary import load_vocabulary
from chainage.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group, null IDs are
    allowed, and duplicate rows get the same result. A distance equal to the threshold passes.
    """
    return drop_outliers(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null and empty texts never match, and rows with a null ID are kept. Duplicate rows are reduced to one,
    and a similarity equal to the threshold counts as a match.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of twenty words or more that occur earlier in the corpus.

    All rows are kept, and null texts remain null. Null IDs sort last, and ties on ID are broken by a hash
    of the text. Among duplicate rows, only one keeps its passages.
    """
    return remove_duplicate_passages(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) with placeholders that identify its type.

    All rows are kept, including duplicates and rows with a null ID. Null and empty texts are unchanged.
    Overlapping or tied spans share the first span's placeholder.
    """
    return mask_personal_data(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    A null or empty text produces one row with no sequence. A null source never causes a conflict, duplicate
    rows are packed separately, and chunks of equal length are ordered by ID.
    """
    return pack_texts(docs, load_vocabulary(COUNTING_VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("personal_data", personal_data),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    If ``output_dir`` is set, each stage's result is saved to a new subdirectory named after the stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name, output_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
