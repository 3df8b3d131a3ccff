"""Partition columns derived from a table's data columns, so an update rewrites only the affected partitions.

The table adds the derived column on write and drops it on read. The column name encodes the partitioning
parameter, which lets the table detect when that parameter has changed.
"""

from typing import NamedTuple


class DerivedPartition(NamedTuple):
    """A partition ``column`` and its SQL ``expression``; ``on_route_alone`` is true if it depends only on the route."""

    column: str
    expression: str
    on_route_alone: bool = False


def partition_by_time(time_col: str, days: int) -> DerivedPartition:
    """Partition into numbered intervals of ``days`` days, for rows that mostly arrive soon after their event time."""
    return DerivedPartition(
        f"span_of_{days:d}_days", f"floor(unix_date(date({time_col})) / {days:d})"
    )


def partition_by_hash(*exprs: str, buckets: int) -> DerivedPartition:
    """Partition into hash buckets, for rows that may be updated regardless of age."""
    return DerivedPartition(
        f"bucket_of_{buckets:d}", f"pmod(xxhash64({', '.join(exprs)}), {buckets:d})"
    )


def partition_by_route(buckets: int) -> DerivedPartition:
    """Partition by a case-insensitive hash of the route ID, so jobs on a subset of routes can prune partitions."""
    return DerivedPartition(
        f"route_bucket_of_{buckets:d}",
        partition_by_hash("upper(linkid)", buckets=buckets).expression,
        True,
    )


def partition_by_station_range(station_col: str, near: int) -> DerivedPartition:
    """Partition by station on a log2 scale: 0 up to ``near``, then one more partition for each doubling.

    This isolates most of a very long route, so updating short routes stored alongside it does not rewrite it.
    """
    return DerivedPartition(
        f"reach_beyond_{near:d}",
        f"IF({station_col} > {near:d}, ceil(log2({station_col} / {near:d}D)), 0)",
    )
