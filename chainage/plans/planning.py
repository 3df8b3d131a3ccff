"""Maintenance planning on graded segments: condition, deterioration rates and budget impact.

``segments`` is always the output of ``roughness.segment_condition``. Year-on-year comparisons use only
the second semester, when the whole network is surveyed.
"""

from pyspark.sql import DataFrame

from chainage.functions.codes import extract_province_id
from chainage.functions.exact import from_ticks, overlap_ticks, to_ticks
from chainage.functions.expressions import aliased_columns, partition_by, sum_where
from chainage.functions.grades import GRADES, UNSTABLE_GRADES
from chainage.keys import (
    PERIOD_KEY,
    ROUTE_KEY,
    ROUTE_YEAR_KEY,
    SEGMENT_KEY,
    STATIONS_PER_KM,
)
from chainage.operators.intervals import interval_join
from chainage.operators.ordered import label_islands
from chainage.operators.ranking import first_per_group, top_n_per_group
from chainage.operators.sections import SplitCriteria, split_into_sections
from chainage.session import materialize

MAIN_SEMESTER = 2
IN_MAIN_SURVEY = f"semester = {MAIN_SEMESTER}"

# Key that identifies a segment across years.
LOCATION_KEY = ["linkid", "from_sta", "to_sta"]

# Number of segments per chunk when splitting routes into sections, about 100 km.
SECTION_CHUNK_ROWS = 1_000


def value_at_year_offset(value: str, years: int) -> str:
    """Return SQL for a main-survey segment's ``value`` exactly ``years`` later (earlier if negative), or null."""
    frame_bound = f"{abs(years)} {'FOLLOWING' if years > 0 else 'PRECEDING'}"
    return f"max({value}) OVER ({partition_by(LOCATION_KEY)} ORDER BY survey_year RANGE BETWEEN {frame_bound} AND {frame_bound})"


def count_grade_transitions(segments: DataFrame) -> DataFrame:
    """Count segments by grade transition per year and province, including unchanged grades."""
    partition_key = ["survey_year", "prov_id", "from_grade"]
    return (
        _with_previous_grade(segments.filter(IN_MAIN_SURVEY))
        .filter("from_grade IS NOT NULL AND grade IS NOT NULL")
        .groupBy(
            "survey_year",
            *aliased_columns(prov_id=extract_province_id()),
            "from_grade",
            *aliased_columns(to_grade="grade"),
        )
        .agg(
            *aliased_columns(
                segment_count="count(*)",
                length_km=from_ticks(sum_where(to_ticks("segment_length"))),
            )
        )
        .selectExpr(
            "*",
            f"segment_count / sum(segment_count) OVER ({partition_by(partition_key)}) AS move_share",
        )
    )


def forecast_condition(segments: DataFrame, years: int = 10) -> DataFrame:
    """Return each route's length by grade for the latest period and each of the next ``years`` years.

    The forecast is a Markov chain based on the annual grade transitions observed in the route's province,
    including repairs. A grade with no observed transitions in that province stays unchanged.
    """
    transition_counts = materialize(
        _with_previous_grade(segments)
        .groupBy(*ROUTE_KEY, "from_grade", "grade")
        .agg(
            *aliased_columns(
                prov_id=extract_province_id(),
                segments="count(*)",
                length=f"sum({to_ticks('segment_length')})",
            )
        )
    )
    probabilities = {}
    for from_grade in GRADES:
        total_count = sum_where(
            "segments", f"from_grade = '{from_grade}' AND grade IS NOT NULL"
        )
        for to_grade in GRADES:
            pair_count = sum_where(
                "segments", f"from_grade = '{from_grade}' AND grade = '{to_grade}'"
            )
            probabilities[f"{from_grade}_to_{to_grade}"] = (
                f"coalesce(try_divide({pair_count}, {total_count}), {int(from_grade == to_grade)})"
            )
    transition_matrices = transition_counts.groupBy("prov_id").agg(
        *aliased_columns(probabilities)
    )

    period = f"struct({', '.join(PERIOD_KEY)})"
    length_columns = [f"{grade}_km" for grade in GRADES]
    initial_states = (
        transition_counts.withColumn(
            "_latest", transition_counts.selectExpr(f"max({period})").scalar()
        )
        .filter(f"{period} = _latest")
        .groupBy("linkid", "prov_id")
        .agg(
            *aliased_columns(
                {
                    f"{grade}_km": from_ticks(sum_where("length", f"grade = '{grade}'"))
                    for grade in GRADES
                }
            )
        )
    )
    next_state = ", ".join(
        " + ".join(
            f"element_at(path, -1).{from_grade}_km * {from_grade}_to_{to_grade}"
            for from_grade in GRADES
        )
        + f" AS {to_grade}_km"
        for to_grade in GRADES
    )
    forecast_states = (
        f"aggregate(array_repeat(0, {years:d}), array(struct({', '.join(length_columns)})),"
        f" (path, step) -> array_append(path, struct({next_state})))"
    )
    return (
        initial_states.join(transition_matrices, "prov_id")
        .selectExpr("linkid", f"posexplode({forecast_states}) AS (years_ahead, state)")
        .select("linkid", "years_ahead", "state.*")
    )


def find_unstable_stretches(segments: DataFrame) -> DataFrame:
    """Merge contiguous poor and bad segments into stretches that can be tendered as maintenance works."""
    unstable = segments.filter(
        f"grade IN {UNSTABLE_GRADES} AND from_sta < to_sta"
    ).select(
        *SEGMENT_KEY,
        "iri",
        *aliased_columns(length=to_ticks("segment_length"), is_bad="grade = 'bad'"),
    )
    return (
        label_islands(materialize(unstable), ROUTE_KEY, "from_sta", "to_sta")
        .groupBy(*ROUTE_KEY, *aliased_columns(from_sta="island"))
        .agg(
            *aliased_columns(
                to_sta="max(to_sta)",
                segment_count="count(*)",
                length_km=from_ticks(sum_where("length")),
                bad_km=from_ticks(sum_where("length", "is_bad")),
                mean_iri="mean(iri)",
                max_iri="max(iri)",
            )
        )
    )


def homogeneous_sections(
    segments: DataFrame,
    min_segments: int = 5,
    min_gain: float = 10.0,
    chunk_rows: int = SECTION_CHUNK_ROWS,
) -> DataFrame:
    """Split each route into sections of uniform roughness, so that each can be given a single treatment.

    A split is accepted only if it reduces the squared error of ``iri`` by at least ``min_gain``.
    """
    sections = split_into_sections(
        materialize(segments.select(*SEGMENT_KEY, "iri")),
        ROUTE_KEY,
        ["from_sta", "to_sta IS NULL", "to_sta"],
        "iri",
        SplitCriteria(min_segments, min_gain),
        chunk_rows,
    )
    return sections.withColumnRenamed("section_mean", "section_iri")


def overlay_deflections(segments: DataFrame, deflections: DataFrame) -> DataFrame:
    """Aggregate corrected FWD points per segment, to distinguish structural weakness from surface roughness."""
    points = deflections.select(
        *ROUTE_YEAR_KEY, "sta", "corr_fwd_d1", "corr_d0_d200"
    ).dropna(subset="corr_fwd_d1")
    joined = interval_join(
        materialize(
            segments.filter(IN_MAIN_SURVEY).select(*SEGMENT_KEY, "iri", "grade")
        ),
        materialize(points),
        ROUTE_YEAR_KEY,
        ("from_sta", "to_sta"),
        ("sta", "sta"),
        "from_sta <= sta AND sta < to_sta",
    )
    return joined.groupBy(*SEGMENT_KEY, "iri", "grade").agg(
        *aliased_columns(
            point_count="count(*)",
            mean_d0="mean(corr_fwd_d1)",
            max_d0="max(corr_fwd_d1)",
            mean_curvature="mean(corr_d0_d200)",
        )
    )


def overlay_budget(segments: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return each budgeted stretch's surveyed length and mean roughness for its budget year and the year before.

    Each segment is weighted by the length of its overlap with the stretch.
    """
    years = {"before": "budget_year - 1", "after": "budget_year"}
    stretches = materialize(stretches)
    surveyed = segments.filter(f"{IN_MAIN_SURVEY} AND from_sta < to_sta").selectExpr(
        *ROUTE_YEAR_KEY, "from_sta AS segment_from", "to_sta AS segment_to", "iri"
    )
    joined = interval_join(
        stretches.selectExpr(
            "*", f"explode(array({', '.join(years.values())})) AS survey_year"
        ),
        materialize(surveyed),
        ROUTE_YEAR_KEY,
        ("from_sta", "to_sta"),
        ("segment_from", "segment_to"),
        "segment_from < to_sta AND from_sta < segment_to",
    ).select(
        "*",
        *aliased_columns(
            shared=overlap_ticks(("from_sta", "to_sta"), ("segment_from", "segment_to"))
        ),
    )

    length_aggregates, iri_aggregates = {}, {}
    for suffix, year in years.items():
        total_weight = sum_where("shared", f"survey_year = {year}")
        length_aggregates[f"km_{suffix}"] = (
            f"{from_ticks(total_weight)} / {STATIONS_PER_KM}"
        )
        iri_aggregates[f"iri_{suffix}"] = (
            f"try_divide({sum_where('shared * iri', f'survey_year = {year}')}, {total_weight})"
        )
    with_unmatched = joined.unionByName(stretches, allowMissingColumns=True)
    return with_unmatched.groupBy(*stretches.columns).agg(
        *aliased_columns({**length_aggregates, **iri_aggregates})
    )


def rank_maintenance_priorities(
    condition: DataFrame, daily_traffic: DataFrame, per_province: int = 5
) -> DataFrame:
    """Return each province's top routes by daily vehicle-kilometres on poor or bad road (``exposure``).

    ``condition`` is a roughness report. Each route uses its latest traffic count as of the survey year.
    """
    with_traffic = condition.join(
        daily_traffic.selectExpr("linkid", "survey_year AS count_year", "aadt"),
        "linkid",
    )
    routes = first_per_group(
        with_traffic.filter("count_year <= survey_year"), ROUTE_KEY, ["count_year DESC"]
    )
    with_exposure = routes.select(
        "*",
        *aliased_columns(
            _exposure=f"{to_ticks('tdk_mantap_km')} * CAST(aadt AS DECIMAL(18, 0))"
        ),
    )
    ranked = top_n_per_group(
        with_exposure.filter("_exposure > 0"),
        [*PERIOD_KEY, "prov_id"],
        ["_exposure DESC", "linkid"],
        per_province,
        "priority_no",
    )
    return ranked.selectExpr(
        *PERIOD_KEY,
        "prov_id",
        "priority_no",
        "linkid",
        "tdk_mantap_km AS unstable_km",
        "count_year",
        "aadt",
        f"{from_ticks('_exposure')} AS exposure",
    )


def _with_previous_grade(segments: DataFrame) -> DataFrame:
    """Add ``from_grade``, the previous year's grade, for main-survey segments with a non-null ``to_sta``."""
    previous_grade = value_at_year_offset(f"IF({IN_MAIN_SURVEY}, grade, NULL)", -1)
    return segments.select(
        "*",
        *aliased_columns(
            from_grade=f"IF({IN_MAIN_SURVEY} AND to_sta IS NOT NULL, {previous_grade}, NULL)"
        ),
    )
