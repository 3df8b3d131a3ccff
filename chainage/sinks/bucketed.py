"""Tables with matching bucketing and sort order, so Spark can join and aggregate them without a shuffle."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainage.functions.expressions import quoted
from chainage.keys import PERIOD_KEY, Period
from chainage.sources.folder import Folder

_BUCKET_SPEC_FILE = "_buckets.json"
_VERSIONS_FILE = "_versions.json"


class BucketedTable:
    """A Parquet table of ``schema`` at ``path``, partitioned by period and hashed by ``key`` into ``buckets``.

    Spark heeds buckets only in a table of its catalog. The layout is kept beside the files, so any session
    can enter the table in its own catalog, and no metastore is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int,
    ):
        self.spark = spark
        self.key = list(key)
        self.buckets = buckets
        self._columns = list(map(quoted, schema.names))
        self._folder = Folder(spark, path)
        self._layout = (
            f"({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({', '.join(PERIOD_KEY)})"
            f" CLUSTERED BY ({', '.join(key)}) SORTED BY ({', '.join(key)}) INTO {buckets:d} BUCKETS"
        )
        self._name = f"chainage_{sha256(f'{self._folder.uri} {self._layout}'.encode()).hexdigest()[:24]}"

    def versions(self) -> dict[Period, str | None]:
        """Return the version written for each period, or ``None`` where the write did not complete."""
        return {
            Period(*period): version
            for *period, version in self._folder.read_note(_VERSIONS_FILE) or []
        }

    def overwrite(self, period: Period, df: DataFrame, version: str) -> None:
        """Overwrite the ``period`` partition with ``df``, which may be empty, writing one file per bucket."""
        self._register()
        self._note_version(period, None)
        select_list = ", ".join(
            name for name in self._columns if name not in map(quoted, PERIOD_KEY)
        )
        partition_spec = (
            f"survey_year = {period.year:d}, semester = {period.semester:d}"
        )
        statement = f"INSERT OVERWRITE {self._name} PARTITION ({partition_spec}) SELECT {select_list} FROM {{rows}}"
        self.spark.sql(statement, rows=df.repartition(self.buckets, *self.key))
        self._note_version(period, version)

    def read(self) -> DataFrame:
        """Read all periods of the table."""
        self._register()
        self.spark.catalog.recoverPartitions(self._name)
        return self.spark.table(self._name).selectExpr(*self._columns)

    def _register(self) -> None:
        stored_layout = self._folder.read_note(_BUCKET_SPEC_FILE)
        if stored_layout is None:
            self._folder.require_unused_or_marked(_BUCKET_SPEC_FILE)
            self._folder.write_note(_BUCKET_SPEC_FILE, self._layout)
        elif stored_layout != self._layout:
            raise ValueError(
                f"{self._folder.path} has other columns or buckets: {stored_layout}"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} {self._layout} LOCATION ?",
            [self._folder.uri],
        )

    def _note_version(self, period: Period, version: str | None) -> None:
        versions = self.versions() | {period: version}
        self._folder.write_note(
            _VERSIONS_FILE, [[*p, versions[p]] for p in sorted(versions)]
        )
