"""Interval joins between pavement ratings (PCI) and the longer inventory segments."""

from pyspark.sql import DataFrame

from chainage.functions.exact import from_ticks, overlap_ticks, to_ticks
from chainage.functions.expressions import aliased_columns
from chainage.keys import ROUTE_KEY, SEGMENT_KEY, STATIONS_PER_KM
from chainage.operators.intervals import interval_join
from chainage.operators.lanes import unpivot_lanes, pivot_lanes


def join_contained_ratings(inventory: DataFrame, pavement: DataFrame) -> DataFrame:
    """Join each rated lane interval to the inventory intervals that contain it in the same lane.

    Duplicates are pre-aggregated: ``lane_rows`` counts the inventory rows, and ``pci_count``, ``pci_total``
    and ``pci_max`` (in ticks) summarise the ratings. A rating that spans two segments matches neither
    and is dropped. Stations are compared without unit conversion.
    """
    lane_aggregates = {"lane_rows": "count(*)", "surf_type": "max(surf_type)"}
    rating_aggregates = {
        "pci_count": "count(*)",
        "pci_total": f"sum({to_ticks('pci')})",
        "pci_max": f"max({to_ticks('pci')})",
        "segment_length": "max(segment_length)",
    }
    lane_bounds = aliased_columns(lane_from="from_sta", lane_to="to_sta")
    joined = interval_join(
        pivot_lanes(pavement.filter("pci IS NOT NULL"), SEGMENT_KEY, rating_aggregates),
        pivot_lanes(
            inventory.filter("surf_type IS NOT NULL"),
            [*ROUTE_KEY, *lane_bounds],
            lane_aggregates,
        ),
        [*ROUTE_KEY, "lane_set"],
        ("from_sta", "to_sta"),
        ("lane_from", "lane_to"),
        "from_sta >= lane_from AND to_sta <= lane_to",
    )
    return unpivot_lanes(
        joined, SEGMENT_KEY, [*lane_aggregates, *rating_aggregates]
    ).filter("lane_rows > 0 AND pci_count > 0")


def aggregate_rated_intervals(inventory: DataFrame, pavement: DataFrame) -> DataFrame:
    """Aggregate ``join_contained_ratings`` across lanes, with the PCI count, total and maximum over all matches."""
    joined = join_contained_ratings(inventory, pavement)
    return joined.groupBy(*SEGMENT_KEY).agg(
        *aliased_columns(
            surf_type="max(surf_type)",
            segment_length="max(segment_length)",
            pci_count="sum(pci_count * lane_rows)",
            pci_total="sum(pci_total * lane_rows)",
            pci_max="max(pci_max)",
        )
    )


def overlay_ratings(inventory: DataFrame, pavement: DataFrame) -> DataFrame:
    """Aggregate ratings from all lanes onto inventory segments, weighted by overlap length.

    Unlike ``aggregate_rated_intervals``, this keeps ratings that span segment boundaries.
    Stations in ``pavement`` are in decametres.
    """
    segments = inventory.filter("from_sta < to_sta").select(*SEGMENT_KEY).distinct()
    ratings = (
        pavement.filter("pci >= 0 AND pci <= 100 AND from_sta < to_sta")
        .groupBy(*ROUTE_KEY, *aliased_columns(rated_from="from_sta", rated_to="to_sta"))
        .agg(
            *aliased_columns(
                pci_count="count(*)",
                pci_total=f"sum({to_ticks('pci')})",
                pci_min="min(pci)",
            )
        )
    )
    overlap = overlap_ticks(("from_sta", "to_sta"), ("rated_from", "rated_to"))
    joined = interval_join(
        segments,
        ratings,
        ROUTE_KEY,
        ("from_sta", "to_sta"),
        ("rated_from", "rated_to"),
        "rated_from < to_sta AND from_sta < rated_to",
    )
    total_weight = "sum(shared * pci_count)"
    return (
        joined.select("*", *aliased_columns(shared=overlap))
        .groupBy(*SEGMENT_KEY)
        .agg(
            *aliased_columns(
                ratings="sum(pci_count)",
                rated_km=f"{from_ticks(total_weight)} / {STATIONS_PER_KM}",
                pci=from_ticks(f"sum(shared * double(pci_total)) / {total_weight}"),
                min_pci="double(min(pci_min))",
            )
        )
    )
