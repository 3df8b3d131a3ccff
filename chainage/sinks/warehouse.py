"""The warehouse directory where jobs store their output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from chainage.session import create_run_folder, utc_now
from chainage.sinks.partitioning import DerivedPartition, partition_by_route
from chainage.sinks.table import ParquetTable
from chainage.sources.folder import Folder

# Up to this bucket count, every task can write a file to every bucket without causing a small-files problem.
_SMALL_BUCKET_COUNT = 8
_PROBE_FILE = "_last_probe.json"


@dataclass(frozen=True)
class Warehouse:
    """Output tables, streaming checkpoints and models, each in its own subdirectory of ``root``.

    The cost of an update depends on the size of the affected partitions, so large tables are partitioned
    into ``route_buckets`` or into date ranges of ``partition_days``. Choose both when the warehouse is
    created, so that a partition holds at most a few gigabytes.
    """

    spark: SparkSession
    root: str
    route_buckets: int = 4
    partition_days: int = 91

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, purpose: str, route_buckets: int = 1
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory. Bucketing only helps if tables are updated."""
        return cls(spark, create_run_folder(spark, purpose), route_buckets)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def probe(self) -> None:
        """Check that a small file can be written to the warehouse and read back, and raise otherwise."""
        folder = Folder(self.spark, self.root)
        folder.write_note(_PROBE_FILE, utc_now().isoformat())
        if folder.read_note(_PROBE_FILE) is None:
            raise OSError(f"{self.root} does not keep what is written to it")

    def table(
        self,
        name: str,
        partition_by: Sequence[str | DerivedPartition],
        rebalance: bool = False,
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), partition_by, rebalance)

    def route_table(
        self,
        name: str,
        period_columns: Sequence[str],
        *subpartitions: DerivedPartition,
        sort: bool = False,
    ) -> ParquetTable:
        """A table that is partitioned by ``period`` and then by route, so that one route is updated in one bucket.

        To ``sort`` its files by route pays if routes have many rows each and are often read by themselves.
        """
        partition_by = [
            *period_columns,
            partition_by_route(self.route_buckets),
            *subpartitions,
        ]
        rebalance = self.route_buckets > _SMALL_BUCKET_COUNT
        return ParquetTable(
            self.spark,
            self.path(name),
            partition_by,
            rebalance,
            "linkid" if sort else None,
        )
