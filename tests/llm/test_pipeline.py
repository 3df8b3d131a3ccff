"""Test all pipeline stages end to end, using synthetic cases injected among clean documents."""

import pytest

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.helpers import prose, with_conflicting_columns


def test_each_stage_changes_only_its_target_documents(spark, documents, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 150) for doc_id in range(70)}
    shared_passage = prose(100, 55)
    injected_texts = {
        **{70: None, 71: "too short", 72: prose(72, 150).upper().replace(" ", "!! ")},
        **{73: clean_texts[1], 74: f"{clean_texts[2]} and more"},
        **{
            75: f"{prose(75, 100)}\n{shared_passage}",
            76: f"{shared_passage}\n{prose(76, 100)}",
        },
        **{77: f"{prose(77, 150)} someone@example.com"},
    }
    docs = documents(clean_texts | injected_texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    expected = clean_texts | injected_texts
    stage_changes = [
        ([70, 71, 72], {}),
        ([73, 74], {}),
        ([], {76: prose(76, 100)}),
        ([], {77: f"{prose(77, 150)} [EMAIL]"}),
    ]
    for (name, _), (dropped_ids, rewritten_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        expected = {
            doc_id: text
            for doc_id, text in (expected | rewritten_texts).items()
            if doc_id not in dropped_ids
        }
        result_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert result_df.dtypes == docs.dtypes and collect_tuples(
            result_df
        ) == collect_tuples(documents(expected)), name
    assert collect_tuples(packed_df.filter("bin_id IS NOT NULL"), "doc_id") == [
        (doc_id,) for doc_id in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 3, 4, 5, None]),
        ("near_duplicates", [1, 2, 3, 5, None]),
        ("substring_dedup", [1, 2, 3, 3, 4, 5, None]),
        ("personal_data", [1, 2, 3, 3, 4, 5, None]),
        ("best_fit_packing", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tables, name, ids
):
    text, long_text = prose(3, 90), prose(5, 30_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        *[(3, text, "en", "web", 1)] * 2,
    ]
    rows += [
        (4, text, None, "web", None),
        (5, long_text, "en", None, len(long_text)),
        (None, prose(6, 90), "en", "web", 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(tables.other(schema, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes and collect_tuples(
            result_df.filter("doc_id = 5"), "text"
        ) == [(long_text,)]
    assert [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")] == ids


def test_empty_input(spark, documents, tmp_path):
    documents({}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
