"""Pavement deflection under load, a measure of the road's structural strength.

Readings come from a falling-weight deflectometer (FWD), a light-weight deflectometer (LWD) or a Benkelman
beam (BB). They are normalised to a standard load and a standard temperature to make them comparable.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainage.errors import CoefficientError
from chainage.functions.expressions import (
    nested_literal,
    case_when,
    aliased_columns,
    nan_to_null,
)
from chainage.keys import ROUTE_YEAR_KEY
from chainage.operators.ranking import first_per_group
from chainage.sources.coefficients import Coefficients
from chainage.sources.schemas import require_columns

STANDARD_LOAD = 40.0

# Mean annual pavement temperature in Celsius, and the highest temperature ratio (in tenths) the matrices cover.
MEAN_PAVEMENT_TEMPERATURE = 41
MAX_RATIO_TENTHS = 18

TEST_CONDITION_COLUMNS = ("asphalt_temp", "surf_thickness")

# A reading is located on its route by either a single station or an interval.
STATION_KEY = ("sta",)
INTERVAL_KEY = ("from_sta", "to_sta")


@dataclass(frozen=True)
class Instrument:
    """An instrument's sensor columns, optional load column, and whether it records repeated drops."""

    name: str
    sensors: tuple[str, ...]
    load: str | None = None
    repeats_drops: bool = False

    @property
    def measurements(self) -> list[str]:
        return [self.load, *self.sensors] if self.load else list(self.sensors)

    @property
    def calculated(self) -> list[str]:
        """The columns that ``correct_deflections`` adds."""
        if not self.load:
            return [
                "bb_d0",
                "bb_d0_d200",
                "bb_d0_corr",
                "bb_d0_d200_corr",
                "fwd_d0",
                "fwd_d0_d200",
            ]
        return [
            *(
                f"{prefix}_{name}"
                for prefix in ("norm", "corr")
                for name in self.sensors
            ),
            "d0_d200",
            "corr_d0_d200",
        ]

    @property
    def d0(self) -> str:
        """The column holding the corrected centre deflection, used to compare instruments."""
        return f"corr_{self.sensors[0]}" if self.load else "fwd_d0"


INSTRUMENTS = {
    instrument.name: instrument
    for instrument in (
        Instrument("FWD", ("fwd_d1", "fwd_d2"), load="force_kn", repeats_drops=True),
        Instrument("LWD", ("lwd_d0", "lwd_d1"), load="load_kg"),
        Instrument("BB", ("bb_d1", "bb_d2", "bb_d3")),
    )
}


def get_instrument(name: str) -> Instrument:
    """Return the named instrument, raising ``ValueError`` if it is unknown."""
    if name not in INSTRUMENTS:
        raise ValueError(
            f"the instrument is one of {', '.join(INSTRUMENTS)}, not {name!r}"
        )
    return INSTRUMENTS[name]


def filter_by_instrument(readings: DataFrame, instrument: str) -> DataFrame:
    """Filter readings to one instrument. Input without an ``instrument`` column is returned unfiltered."""
    name = get_instrument(instrument).name
    return (
        readings.filter(f"instrument = '{name}'")
        if "instrument" in readings.columns
        else readings
    )


def select_closest_drops(
    drops: DataFrame,
    standard_load: float = STANDARD_LOAD,
    location: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return the FWD drop closest to the standard load for each location and direction, unmodified.

    Ties are broken by ingestion order (``objectid``), or by the lowest readings if that column is absent.
    Drops with a missing force or a null key column are excluded.
    """
    if not location:
        raise ValueError("name a station column or the two columns of an interval")
    group_key = [*ROUTE_YEAR_KEY, "survey_direc", *location]
    require_columns(drops, [*group_key, "force_kn"], "the deflection survey")
    tiebreakers = [
        name
        for name in ("objectid", *INSTRUMENTS["FWD"].measurements)
        if name in drops.columns
    ]
    valid_drops = drops.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in [*group_key, nan_to_null("force_kn")]
        )
    )
    return first_per_group(
        valid_drops,
        group_key,
        [f"abs(force_kn - {float(standard_load)}D)", *tiebreakers],
    )


def correct_deflections(
    readings: DataFrame,
    instrument: str,
    coefficients: Coefficients,
    standard_load: float = STANDARD_LOAD,
    location: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return an instrument's readings with normalised and corrected deflection columns added.

    ``objectid`` is renamed to ``source_id`` and the date columns are dropped; other columns pass
    through. A missing measurement or lookup value yields null in the columns derived from it.
    """
    spec = get_instrument(instrument)
    if not location:
        raise ValueError("name a station column or the two columns of an interval")
    measurement_columns = [*TEST_CONDITION_COLUMNS, *spec.measurements]
    require_columns(
        readings, ["linkid", *location, *measurement_columns], "the deflection survey"
    )

    df = filter_by_instrument(readings, instrument)
    if spec.repeats_drops:
        df = select_closest_drops(df, standard_load, location)
    df = (
        df.withColumns(
            {name: F.expr(nan_to_null(name)) for name in measurement_columns}
        )
        .withColumnRenamed("objectid", "source_id")
        .drop("survey_date", "update_date")
    )
    if spec.load:
        return _normalise_readings(df, spec, coefficients, standard_load)
    return _compute_rebounds(df, coefficients)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the lowest ``objectid`` and counting occurrences in ``copies``."""
    measurement_columns = [
        *TEST_CONDITION_COLUMNS,
        *(name for spec in INSTRUMENTS.values() for name in spec.measurements),
    ]
    measurement_key = aliased_columns(
        {name: nan_to_null(name) for name in measurement_columns}
    )
    return readings.groupBy(
        "instrument",
        *ROUTE_YEAR_KEY,
        "sta",
        "survey_direc",
        "drop_id",
        *measurement_key,
    ).agg(
        *aliased_columns(
            objectid="min(objectid)", copies="count(*)", last_update="max(update_date)"
        )
    )


def compute_design_deflections(
    points: DataFrame, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the overlay design deflection per year and route from corrected FWD points.

    ``design_d0`` is ``num_stddevs`` standard deviations above the mean, so that it covers nearly all of the
    route. A ``variation`` above about 0.3 means the route is too variable for a single design.
    """
    mean = "mean(corr_fwd_d1)"
    stddev = "stddev_samp(corr_fwd_d1)"
    return (
        points.filter("corr_fwd_d1 IS NOT NULL")
        .groupBy(*ROUTE_YEAR_KEY)
        .agg(
            *aliased_columns(
                point_count="count(*)",
                mean_d0=mean,
                variation=f"try_divide({stddev}, {mean})",
                design_d0=f"{mean} + {float(num_stddevs)}D * {stddev}",
                mean_curvature="mean(corr_d0_d200)",
            )
        )
    )


def temperature_ratio_tenths(temperature: str = "asphalt_temp") -> str:
    """Return SQL for the mean-to-measured temperature ratio in tenths, rounded half to even.

    A null temperature maps to the maximum ratio, which is the coldest case.
    """
    ratio = f"try_divide({MEAN_PAVEMENT_TEMPERATURE}D, abs({temperature}))"
    return f"int(least(rint({ratio} * 10), {MAX_RATIO_TENTHS}))"


def temperature_factor(coefficients: Coefficients, matrix: str) -> Column:
    """Look up a reading's correction factor by temperature ratio (row) and nearest thickness (column)."""
    thicknesses = sorted(
        int(name[2:])
        for name in coefficients.columns(matrix)
        if re.fullmatch(r"th\d+", name)
    )
    factors_by_ratio: dict[int, list[float | None]] = {}
    for (ratio,), entry in coefficients.keyed(matrix, "ampt_tlap").items():
        tenths = round(ratio * 10)
        if tenths in factors_by_ratio:
            raise CoefficientError(
                f"lookup {matrix} has two rows for the ratio {tenths / 10}"
            )
        factors_by_ratio[tenths] = [
            entry.get(f"th{thickness}") for thickness in thicknesses
        ]
    factors = nested_literal(
        [factors_by_ratio.get(tenths) for tenths in range(MAX_RATIO_TENTHS + 1)],
        "array<array<double>>",
    )
    return F.get(
        F.get(factors, F.expr(temperature_ratio_tenths())),
        _nearest_thickness_index(thicknesses),
    )


def conversion_factor(coefficients: Coefficients, table: str) -> Column:
    """Look up the Benkelman beam to FWD conversion factor for the nearest tabulated thickness."""
    entries = coefficients.keyed(table, "surf_thickness")
    factors = nested_literal(
        [entry.get("factor") for entry in entries.values()], "array<double>"
    )
    return F.get(
        factors, _nearest_thickness_index([thickness for (thickness,) in entries])
    )


def _nearest_thickness_index(thicknesses: Sequence[float]) -> Column:
    """Return the index nearest ``surf_thickness`` in an ascending list. Ties round down; null maps to 0."""
    midpoints = [(lower + upper) / 2 for lower, upper in pairwise(thicknesses)]
    branches = [
        (f"surf_thickness > {midpoint}D", index)
        for index, midpoint in enumerate(midpoints, 1)
    ]
    return F.expr(case_when(reversed(branches), 0))


def _normalise_readings(
    df: DataFrame, spec: Instrument, coefficients: Coefficients, standard_load: float
) -> DataFrame:
    """Normalise and temperature-correct the centre and 200 mm deflections; their difference is the curvature."""
    centre, offset = spec.sensors
    scale = f"try_divide({float(standard_load)}D, {spec.load})"
    normalised = df.select(
        "*",
        *aliased_columns(
            {f"norm_{name}": f"{scale} * ({name} / 1000)" for name in spec.sensors}
        ),
    )
    corrected = _apply_factors(
        normalised.select(
            "*", *aliased_columns(d0_d200=f"norm_{centre} - norm_{offset}")
        ),
        lambda matrix: temperature_factor(coefficients, matrix),
        {
            f"corr_{centre}": (f"norm_{centre}", "d0_temp"),
            f"corr_{offset}": (f"norm_{offset}", "d200_temp"),
        },
    )
    return corrected.select(
        "*", *aliased_columns(corr_d0_d200=f"corr_{centre} - corr_{offset}")
    )


def _compute_rebounds(df: DataFrame, coefficients: Coefficients) -> DataFrame:
    """Compute temperature-corrected rebounds from the three dial readings and convert them to FWD equivalents."""
    corrected = _apply_factors(
        df.select(
            "*", *aliased_columns(bb_d0="bb_d3 - bb_d1", bb_d0_d200="bb_d2 - bb_d1")
        ),
        lambda matrix: temperature_factor(coefficients, matrix),
        {
            "bb_d0_corr": ("bb_d0", "bb_d0_temp"),
            "bb_d0_d200_corr": ("bb_d0_d200", "bb_d0_d200_temp"),
        },
    )
    return _apply_factors(
        corrected,
        lambda table: conversion_factor(coefficients, table),
        {
            "fwd_d0": ("bb_d0_corr", "bb_d0_fwd"),
            "fwd_d0_d200": ("bb_d0_d200_corr", "bb_d0_d200_fwd"),
        },
    )


def _apply_factors(
    df: DataFrame,
    get_factor: Callable[[str], Column],
    outputs: dict[str, tuple[str, str]],
) -> DataFrame:
    """Add a column for each ``name: (source, lookup)`` in ``outputs``, equal to ``source * get_factor(lookup)``."""
    return df.withColumns(
        {
            name: df[source] * get_factor(lookup)
            for name, (source, lookup) in outputs.items()
        }
    )
