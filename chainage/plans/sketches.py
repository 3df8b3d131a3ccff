"""Province-level statistics of the roughness survey, computed with mergeable sketches.

The data is skewed: one province may hold a third of all readings. Each task summarises its own rows
in a sketch of a few kilobytes, so only the sketches are shuffled.
"""

from pyspark.sql import DataFrame

from chainage.functions.codes import extract_province_id
from chainage.functions.expressions import aliased_columns
from chainage.keys import PERIOD_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def roughness_quantiles(roughness: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper percentiles of ``iri`` per period and province, plus an ``all`` rollup."""
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    return (
        roughness.filter("linkid IS NOT NULL AND iri IS NOT NULL")
        .selectExpr(
            *PERIOD_KEY,
            "double(iri) AS iri",
            f"explode(array({extract_province_id()}, 'all')) AS prov_id",
        )
        .groupBy(*PERIOD_KEY, "prov_id")
        .agg(
            *aliased_columns(
                readings="count(*)",
                found=f"percentile_approx(iri, array({probabilities}), {round(1 / rank_error)})",
            )
        )
        .select(
            "*",
            *aliased_columns({name: f"found[{i}]" for i, name in enumerate(QUANTILES)}),
        )
        .drop("found")
    )


def approx_distinct_segments(
    roughness: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct lane segments measured per province, per period and cumulatively, to about 1 percent.

    ``roughness`` must be in decametres so that segment keys are consistent across periods.
    """
    cumulative_sketch = f"hll_union_agg(sketch) OVER (PARTITION BY prov_id ORDER BY {', '.join(PERIOD_KEY)})"

    def estimate_sql(sketch: str) -> str:
        # Union the sketch with itself: only a merged sketch gives an estimate independent of row order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return (
        roughness.filter(
            "linkid IS NOT NULL AND lane_code IS NOT NULL AND from_sta IS NOT NULL AND iri IS NOT NULL"
        )
        .groupBy(*PERIOD_KEY, *aliased_columns(prov_id=extract_province_id()))
        .agg(
            *aliased_columns(
                readings="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(linkid, lane_code, from_sta), {precision_bits:d})",
            )
        )
        .select("*", *aliased_columns(to_date=cumulative_sketch))
        .select(
            *PERIOD_KEY,
            "prov_id",
            "readings",
            *aliased_columns(
                segments_in_period=estimate_sql("sketch"),
                segments_to_date=estimate_sql("to_date"),
            ),
        )
    )
