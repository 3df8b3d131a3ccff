"""SparkSession setup and helpers for caching, checkpointing and collecting intermediate results."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from chainage.errors import SurveyError
from chainage.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only: the jobs produce the same results without these settings.
DEFAULT_SPARK_CONF = {
    # Survey rows compress to a few bytes each, so even a small file may have too many rows to broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    # After a shuffle, AQE knows the actual size of a join side.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A full refresh generates several hundred classes, which a stream reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sessions, including those cloned by a stream, only share generated classes if they share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# A survey row takes about 7 bytes in Parquet and 40 in a shuffle, but several hundred in a sort or aggregation.
# With Spark's default partition sizes, a single task would process gigabytes of rows.
SURVEY_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}

# Per (session, config key): the number of active overrides, and the value to restore after the last one exits.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf: dict[tuple[SparkSession, str], str | None] = {}
_conf_lock = threading.Lock()


def build_session(app_name: str = "chainage") -> SparkSession:
    """Get or create a session, applying ``DEFAULT_SPARK_CONF`` for keys not set by ``spark-submit``."""
    startup_conf = (
        SparkConf()
        .setAppName(app_name)
        .set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    active_conf = SparkContext.getOrCreate(startup_conf).getConf()
    missing_conf = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark config. Overlapping blocks, in any thread, use the first block's value."""
    ref_key = spark, key
    with _conf_lock:
        if not _conf_ref_counts[ref_key]:
            _original_conf[ref_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[ref_key] -= 1
            if not _conf_ref_counts[ref_key]:
                del _conf_ref_counts[ref_key]
                if (original_value := _original_conf.pop(ref_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap task sizes at ``SURVEY_TASK_SIZE_CONF`` within a ``with`` block, so task count scales with the input.

    Smaller session values are kept. Spark cannot split a Parquet row group, so a task reads at least one.
    """
    with ExitStack() as stack:
        for key, max_bytes in SURVEY_TASK_SIZE_CONF.items():
            stack.enter_context(
                setting(spark, key, min(max_bytes, _parse_bytes(spark.conf.get(key))))
            )
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The config is optional only in local mode, which falls back to a temporary directory for the session's lifetime.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    temp_folder = Folder(spark, f"{tempfile.gettempdir()}/chainage-{uuid.uuid4().hex}")
    temp_folder.create_temporary()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_run_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory under the shared directory. It is deleted when the application exits."""
    folder = Folder(
        spark, f"{get_shared_folder(spark)}/chainage/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame is left as is."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of periods. Raise ``SurveyError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise SurveyError(f"found more than {limit:,} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
