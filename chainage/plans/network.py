"""The official route register: route lengths, provinces and responsible organisational units.

The register and the assignments may have several rows per route. Each is deduplicated to one row per
route before joining, so that conflicting entries never cause join fan-out.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from chainage.functions.codes import extract_province_id
from chainage.functions.expressions import aliased_columns, timestamp_literal


def is_active_sql(timestamp: str) -> str:
    """Return a SQL predicate for route versions active at ``timestamp``. Bounds are exclusive; null is unbounded."""
    return f"(fromdate IS NULL OR fromdate < {timestamp}) AND (todate IS NULL OR todate > {timestamp})"


def get_active_versions(network: DataFrame, as_of: datetime) -> DataFrame:
    """Return the route versions active at ``as_of``, with their official and measured lengths."""
    return network.filter(is_active_sql(timestamp_literal(as_of))).select(
        "linkid", "sk_length", "real_length", "link_name"
    )


def scale_to_official_length(
    routes: DataFrame,
    length_columns: Sequence[str],
    network: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Set ``total_length`` to the route's official length and scale ``length_columns`` proportionally.

    Budgets and published totals use the official length, which differs from the surveyed length.
    If several versions are active, the longest is used. Routes with none are kept, with null lengths.
    """
    official_lengths = (
        get_active_versions(network, as_of)
        .groupBy("linkid")
        .agg(*aliased_columns(_official="double(max(sk_length))"))
    )
    scaled_exprs = {
        name: f"{name} * try_divide(_official, total_length)" for name in length_columns
    }
    scaled_exprs["total_length"] = "_official"
    return routes.join(official_lengths, "linkid", "left").select(
        *aliased_columns(
            {name: scaled_exprs.get(name, name) for name in routes.columns}
        )
    )


def distinct_routes(survey: DataFrame) -> DataFrame:
    """Return the distinct non-null route ids in a survey, across all periods."""
    return survey.filter("linkid IS NOT NULL").select("linkid").distinct()


def with_province(
    routes: DataFrame, assignments: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Add ``prov_id``, ``prov_name`` and ``name_source``.

    The name comes from the route's open-ended province mapping, falling back to the route id prefix.
    """
    names_by_route = (
        assignments.filter("map_name = 'province' AND end_date IS NULL")
        .groupBy("linkid")
        .agg(*aliased_columns(_mapped="min(prov_name)"))
    )
    names_by_prefix = provinces.groupBy("prov_id").agg(
        *aliased_columns(_by_prefix="min(prov_name)")
    )
    return (
        routes.select("*", *aliased_columns(prov_id=extract_province_id()))
        .join(names_by_route, "linkid", "left")
        .join(names_by_prefix, "prov_id", "left")
        .select(
            *routes.columns,
            "prov_id",
            *aliased_columns(
                prov_name="coalesce(_mapped, _by_prefix)",
                name_source="CASE WHEN _mapped IS NOT NULL THEN 'route'"
                " WHEN _by_prefix IS NOT NULL THEN 'prefix' END",
            ),
        )
    )


def with_org_units(
    routes: DataFrame, assignments: DataFrame, provinces: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the work unit (``satker_ppk_id``) and regional office (``balai_code``) responsible at ``as_of``.

    Routes with no assigned office fall back to their province's office; ``office_source`` records which was used.
    """
    is_active = f"end_date IS NULL OR end_date > {timestamp_literal(as_of)}"
    route_units = (
        assignments.filter(is_active)
        .groupBy("linkid")
        .agg(
            *aliased_columns(
                satker_ppk_id="min(satker_ppk_id) FILTER (WHERE map_name = 'work_unit')",
                _own="min(balai_code) FILTER (WHERE map_name = 'office')",
            )
        )
    )
    province_offices = (
        provinces.filter(is_active)
        .groupBy(*aliased_columns(_province="prov_id"))
        .agg(*aliased_columns(_provincial="min(balai_code)"))
    )
    return (
        routes.select("*", *aliased_columns(_province=extract_province_id()))
        .join(route_units, "linkid", "left")
        .join(province_offices, "_province", "left")
        .select(
            *routes.columns,
            "satker_ppk_id",
            *aliased_columns(
                balai_code="coalesce(_own, _provincial)",
                office_source="CASE WHEN _own IS NOT NULL THEN 'route'"
                " WHEN _provincial IS NOT NULL THEN 'province' END",
            ),
        )
    )
