"""Test the report entry points on the sample corpus."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from chainage.llm import (
    quality_rules,
    reports,
    reports_sql,
    robust_covariance,
    sharding,
)
from chainage.llm.documents import read_table
from chainage.llm.runtime import store
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import brute_force


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        name[: -len("_SQL")].lower()
        for name in vars(reports_sql)
        if name.endswith("_SQL")
    ],
)
def test_report_matches_reference_sql(spark, corpus_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
    assert_same_rows(
        getattr(reports, name)(spark, corpus_dir),
        conn.sql(getattr(reports_sql, f"{name.upper()}_SQL")),
    )


def test_personal_data_spans(spark, sample_dir, sample_texts):
    rows = collect_tuples(reports.personal_data_spans(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        matches = brute_force.find_formatted_identifiers(sample_texts[doc_id])
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert counts == [
            sum(match[0] == kind for match in matches)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected_spans).encode()) and set(
            expected_spans
        ) <= set(spans.split(","))


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = reports.quality_scores(spark, sample_dir)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out in collect_tuples(scores_df, "doc_id", "held_out")
    )
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.03

    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_tuples(
        reports.quality_scores(spark, str(tmp_path))
    ) == collect_tuples(scores_df)


def test_quality_verdicts_agree_with_unseen_labels(spark, sample_dir):
    verdicts_df = reports.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    keep_rates = (
        verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_token_reports_match_reference_tokenizers(
    spark, sample_dir, sample_texts, ranked_vocabulary
):
    tiktoken_encoding = tiktoken.Encoding(
        "test",
        pat_str=brute_force.SPLIT_PATTERN,
        mergeable_ranks=ranked_vocabulary.ids,
        special_tokens={},
    )
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], reports.COUNTING_VOCABULARY))
    )
    expected_round_trip, expected_totals = [], []
    for doc_id, text in sorted(sample_texts.items()):
        ids, count = np.array(tiktoken_encoding.encode_ordinary(text), "<u4"), len(
            hf_tokenizer.encode(text, add_special_tokens=False)
        )
        expected_round_trip.append(
            (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
        )
        expected_totals.append((doc_id, len(text.encode()), count, count > 512))
    assert (
        collect_tuples(reports.token_round_trip(spark, sample_dir))
        == expected_round_trip
    )
    assert collect_tuples(reports.token_totals(spark, sample_dir)) == expected_totals
    packed_totals_df = (
        reports.packed_sequences(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_tuples(packed_totals_df) == [
        (doc_id, count) for doc_id, _, count, _ in expected_totals
    ]


@pytest.mark.parametrize("report", [reports.quality_verdicts, reports.shard_layout])
def test_native_reports_use_no_python_udfs_or_cross_joins(
    spark, tiny_dir, monkeypatch, capsys, report
):
    for module in (quality_rules, robust_covariance, sharding):
        monkeypatch.setattr(
            module, "store", lambda df, name: df.explain() or store(df, name)
        )
    result_df = report(spark, tiny_dir)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert result_df.count() == read_table(spark, tiny_dir, "documents").count()
