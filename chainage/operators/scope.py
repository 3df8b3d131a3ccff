"""Period and route filters that define which part of the network a job processes."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainage.functions.expressions import create_local_df, is_in
from chainage.keys import PERIOD_KEY, Period, period_predicate
from chainage.operators.bloom import BloomFilter
from chainage.operators.skew import skew_join
from chainage.session import collect_bounded

RouteScope = str | Collection[str] | DataFrame | None

ALL_ROUTES = "ALL"

# The size of a routes DataFrame determines the cheapest filter strategy; the result is the same. Small ones are also
# pushed down as an IN predicate for data skipping. Medium ones are broadcast, and large ones broadcast only a Bloom filter.
MAX_NAMED_ROUTES = 200
MAX_BROADCAST_ROUTES = 500_000

# Columns that vary within a route. Those present in the filtered table are used to spread skewed join keys.
_WITHIN_ROUTE = "from_sta sta lane_code survey_date survey_hours survey_minute objectid source_id file_id".split()


@dataclass(frozen=True, eq=False)
class Scope:
    """A filter for the rows that a job reads or replaces. Unset fields impose no restriction.

    ``routes`` is ``None`` or ``"ALL"`` for every route, a single id, a collection of ids (empty selects
    nothing), or a DataFrame with a ``linkid`` column. If the DataFrame also has period columns, each
    route is selected only in those periods.

    ``periods`` lets one run serve several requests: it lists the periods covered, and
    ``whole_periods`` lists the subset in which the ``routes`` filter does not apply.

    Rows are matched on ``route_column``. A null in ``routes`` matches nothing unless ``null_is_route``
    is set, in which case rows with a null route are treated as one route.
    """

    year: int | None = None
    semester: int | None = None
    routes: RouteScope = None
    periods: Collection[Period] | None = None
    whole_periods: Collection[Period] = ()
    ignore_case: bool = False
    route_column: str = "linkid"
    null_is_route: bool = False

    # Cache the route buckets and Bloom filters, since one scope is applied to many tables.
    _buckets: dict[str, list[int]] = field(default_factory=dict, init=False, repr=False)
    _bloom_filters: dict[tuple[str, ...], BloomFilter] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def names_period(self) -> bool:
        """Whether a year or semester was explicitly specified."""
        return self.year is not None or self.semester is not None

    @property
    def has_all_routes(self) -> bool:
        return self.routes is None or (
            isinstance(self.routes, str) and self.routes == ALL_ROUTES
        )

    def with_all_routes(self) -> "Scope":
        """Return a copy with the same periods and no route filter."""
        return replace(self, routes=None)

    def route_buckets(self, spark: SparkSession, bucket: str, limit: int) -> list[int]:
        """Return the distinct values (at most ``limit``) of the SQL ``bucket`` over ``routes``. Requires a route filter."""
        if bucket not in self._buckets:
            route_ids = self.routes
            if not isinstance(route_ids, DataFrame):
                route_ids = create_local_df(
                    spark,
                    [{"linkid": linkid} for linkid in self._listed],
                    "linkid string",
                )
            bucket_rows = collect_bounded(
                route_ids.selectExpr(bucket).distinct(), limit, "buckets"
            )
            self._buckets[bucket] = sorted(bucket_id for (bucket_id,) in bucket_rows)
        return self._buckets[bucket]

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows in scope. If there is no ``semester`` column, periods are matched by year only."""
        return self._inside(rows, exactly=True)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Approximate ``select`` without shuffling ``rows``. With too many routes to broadcast, a few extra may pass whole.

        Use this before per-route processing, then ``trim`` these false positives from the much smaller results.
        """
        return self._inside(rows, exactly=False)

    def trim(self, results_df: DataFrame) -> DataFrame:
        """Drop the false positive routes left by ``narrow``. Expects only a few rows per period and route."""
        if (
            not isinstance(self.routes, DataFrame)
            or self._most_routes <= MAX_BROADCAST_ROUTES
        ):
            return results_df
        keyed_df, route_keys_df = self._keyed(results_df)
        flagged_df = keyed_df.join(
            route_keys_df.distinct().withColumn("_is_chosen", F.lit(True)),
            route_keys_df.columns,
            "left",
        )
        return flagged_df.filter(
            f"_is_chosen OR {_period_filter_sql(self.whole_periods, results_df)}"
        ).select(*results_df.columns)

    def _inside(self, rows: DataFrame, exactly: bool) -> DataFrame:
        in_period_df = rows.filter(self._period_test(rows))
        if self.has_all_routes:
            return in_period_df
        is_whole_period = _period_filter_sql(self.whole_periods, rows)
        matched_df = self._by_route(
            in_period_df.filter(f"NOT {is_whole_period}"),
            selected=True,
            exactly=exactly,
        )
        return (
            matched_df.union(in_period_df.filter(is_whole_period))
            if self.whole_periods
            else matched_df
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are out of scope, the complement of ``select``."""
        is_in_period = self._period_test(rows)
        other_periods_df = rows.filter(f"({is_in_period}) IS NOT TRUE")
        if self.has_all_routes:
            return other_periods_df
        partial_periods_df = rows.filter(
            f"{is_in_period} AND NOT {_period_filter_sql(self.whole_periods, rows)}"
        )
        return other_periods_df.union(
            self._by_route(partial_periods_df, selected=False)
        )

    @property
    def _listed(self) -> Collection[str]:
        return [self.routes] if isinstance(self.routes, str) else self.routes

    @cached_property
    def _few_ids(self) -> set[str | None] | None:
        """The ids in the routes DataFrame, or ``None`` if it has more than ``MAX_NAMED_ROUTES`` rows."""
        first_rows = self.routes.select("linkid").take(MAX_NAMED_ROUTES + 1)
        return (
            {linkid for (linkid,) in first_rows}
            if len(first_rows) <= MAX_NAMED_ROUTES
            else None
        )

    @cached_property
    def _most_routes(self) -> int:
        return self.routes.count() if self._few_ids is None else MAX_NAMED_ROUTES

    def _period_test(self, rows: DataFrame) -> str:
        predicates = ["true"]
        if self.year is not None:
            predicates.append(f"survey_year = {self.year:d}")
        if self.semester is not None and "semester" in rows.columns:
            predicates.append(f"semester = {self.semester:d}")
        if self.periods is not None:
            predicates.append(_period_filter_sql(self.periods, rows))
        return " AND ".join(predicates)

    def _spelled(self, column: str) -> str:
        return f"upper({column})" if self.ignore_case else column

    def _keyed(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``rows`` with the ``_route`` join key added, and the routes DataFrame projected to its join keys."""
        row_route_sql = self._spelled(self.route_column)
        scope_route_sql = self._spelled("linkid")
        if self.null_is_route:
            row_route_sql = f"array({row_route_sql})"
            scope_route_sql = f"array({scope_route_sql})"
        period_cols = [
            name
            for name in PERIOD_KEY
            if name in rows.columns and name in self.routes.columns
        ]
        return rows.selectExpr(
            "*", f"{row_route_sql} AS _route"
        ), self.routes.selectExpr(*period_cols, f"{scope_route_sql} AS _route")

    def _by_route(
        self, rows: DataFrame, selected: bool, exactly: bool = True
    ) -> DataFrame:
        """Return the rows whose route is in ``routes``, or all other rows if ``selected`` is false."""
        row_route_sql = self._spelled(self.route_column)
        if not isinstance(self.routes, DataFrame):
            is_listed = F.expr(row_route_sql).isin(
                [
                    linkid.upper() if self.ignore_case else linkid
                    for linkid in self._listed
                ]
            )
            return rows.filter(is_listed if selected else ~is_listed.eqNullSafe(True))

        if selected and not self.ignore_case and self._few_ids is not None:
            pushdown_filter = F.col(row_route_sql).isin(sorted(self._few_ids - {None}))
            rows = rows.filter(
                pushdown_filter | F.col(row_route_sql).isNull()
                if self.null_is_route
                else pushdown_filter
            )
        keyed_df, route_keys_df = self._keyed(rows)
        join_key = route_keys_df.columns
        how = "left_semi" if selected else "left_anti"
        if self._most_routes <= MAX_BROADCAST_ROUTES:
            return keyed_df.join(F.broadcast(route_keys_df), join_key, how).select(
                *rows.columns
            )

        bloom_key = (*(f"bigint({name})" for name in join_key[:-1]), "_route")
        if bloom_key not in self._bloom_filters:
            self._bloom_filters[bloom_key] = BloomFilter(
                route_keys_df, bloom_key, self._most_routes
            )
        candidates_df, unmatched_df = self._bloom_filters[bloom_key].divide(
            keyed_df, bloom_key
        )
        if not exactly:
            return candidates_df.select(*rows.columns)
        spread_by = [
            "linkid",
            *(name for name in _WITHIN_ROUTE if name in rows.columns),
        ]
        joined_df = skew_join(
            candidates_df, route_keys_df.distinct(), join_key, how, spread_by=spread_by
        )
        return (joined_df if selected else joined_df.unionByName(unmatched_df)).select(
            *rows.columns
        )


EVERYTHING = Scope()


def _period_filter_sql(periods: Collection[Period], rows: DataFrame) -> str:
    if "semester" in rows.columns or not periods:
        return period_predicate(periods)
    return is_in("survey_year", sorted({period.year for period in periods}))
