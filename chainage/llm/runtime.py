"""Runtime helpers for the operators: materialising intermediate tables and shipping this package to executors."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainage.functions.expressions import aliased_columns, quoted
from chainage.session import create_run_folder
from chainage.sources.folder import Folder

# Normalised text used by all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT_SQL = "coalesce(make_valid_utf8(string(text)), '')"

# Vectorised code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def store(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as a new table in ``folder``, or by default in the shared folder until the application ends.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives the
    planner accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or create_run_folder(spark, name)}/{name}"
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder for large tables needed only within the ``with`` block."""
    parent = Folder(spark, create_run_folder(spark, "scratch"))
    with parent.scratch("tables") as name:
        yield f"{parent.path}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Skipped when run from an archive, which was submitted with the job."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_run_folder(spark, "code"))
    name = "chainage-modules.zip"
    folder.write_file(name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
    _shipped_contexts.add(context)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    source: str = TEXT_SQL,
) -> DataFrame:
    """Apply ``func`` to the bytes of ``source`` and return the ``keep`` columns followed by the result columns.

    ``func`` receives a binary array of about ``SLICE_BYTES`` and returns one sequence of values per column
    of the schema ``result_ddl``. A result column replaces any ``keep`` column with the same name.
    """
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    safe_aliases = {
        f"_kept_{i}": quoted(name) for i, name in enumerate(passthrough_cols)
    }
    input_df = docs.select(*aliased_columns(safe_aliases, source=f"binary({source})"))
    schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                *passthrough_arrays, texts = chunk.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *func(texts)], names=schema.names
                )

    return input_df.mapInArrow(map_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and start offsets of a binary array without nulls. The last offset marks the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets. The last offset is the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    byte_offsets = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    for start, stop in zip(slice_starts, [*slice_starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous != value:
            spark.conf.set(key, previous)
