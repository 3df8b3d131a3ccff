"""Fixtures for the corpus operators: small document DataFrames and the sample corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainage.llm.vocabulary import load_vocabulary


@pytest.fixture
def documents(tables):
    """Return a factory that builds documents from an ID-to-text mapping or (ID, text) pairs, allowing duplicates."""

    def make_documents(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [
            (doc_id, text, "en", "web", None if text is None else len(text))
            for doc_id, text in pairs
        ]
        return tables.other(
            "doc_id long, text string, lang string, source string, n_chars long", rows
        )

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def damaged_corpus(tiny_dir, tmp_path_factory) -> str:
    """Write a copy of the smallest corpus with synthetic nulls, invalid vectors and near duplicates."""
    output_dir = tmp_path_factory.mktemp("damaged-corpus")
    rng = np.random.default_rng(3)
    for name in ("documents", "benchmark", "embeddings"):
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "embeddings":
            for source_row, row in zip(rows, rows[5:60]):
                row |= {
                    "label": source_row["label"],
                    "embedding": rng.normal(source_row["embedding"], 0.05).tolist(),
                }
            for row, invalid_value in zip(rows[60:], (0.0, None, np.nan, np.inf)):
                row["embedding"] = [invalid_value] * len(row["embedding"])
        for row in rows:
            row |= {
                column: None for column in table.column_names[1:] if rng.random() < 0.05
            }
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "damaged_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample corpus and a dirty corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def ranked_vocabulary():
    return load_vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def listed_vocabulary():
    return load_vocabulary("byte_bpe_50k.json")
