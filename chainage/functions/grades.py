"""Rules that map an index value and a surface type to a condition grade."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from chainage.functions.codes import PAVED, UNPAVED
from chainage.functions.exact import scalar_to_ticks
from chainage.functions.expressions import case_when, is_in

STABLE_GRADES = ("good", "fair")
UNSTABLE_GRADES = ("poor", "bad")
GRADES = (*STABLE_GRADES, *UNSTABLE_GRADES)


@dataclass(frozen=True)
class Band:
    """The interval ``(low, high]``, or ``[low, high]`` if ``includes_low`` is set. ``None`` means unbounded."""

    low: float | None = None
    high: float | None = None
    includes_low: bool = False

    @property
    def tick_range(self) -> tuple[int | None, int | None]:
        """The exclusive lower and inclusive upper bound, in ticks, for testing a single value."""
        lower_bound = (
            None if self.low is None else scalar_to_ticks(self.low) - self.includes_low
        )
        return lower_bound, None if self.high is None else scalar_to_ticks(self.high)

    def holds(self, total_ticks: str, count: str = "1") -> str:
        """Build a predicate that checks whether the mean ``total_ticks / count`` is within the band.

        Multiplying the bounds instead of dividing the total keeps the comparison exact.
        """
        conditions = [f"{total_ticks} IS NOT NULL"]
        if self.low is not None:
            conditions.append(
                f"{total_ticks} {'>=' if self.includes_low else '>'} {scalar_to_ticks(self.low)}L * {count}"
            )
        if self.high is not None:
            conditions.append(
                f"{total_ticks} <= {scalar_to_ticks(self.high)}L * {count}"
            )
        return f"({' AND '.join(conditions)})"


@dataclass(frozen=True)
class SurfaceBands:
    """Grade bands for one surface category. ``marginal`` is the part of "fair" closest to "poor"."""

    surfaces: Sequence[int]
    good: Band
    fair: Band
    poor: Band
    bad: Band
    marginal: Band | None = None

    @property
    def by_grade(self) -> dict[str, Band]:
        return dict(
            zip(GRADES, (self.good, self.fair, self.poor, self.bad), strict=True)
        )

    @property
    def applies(self) -> str:
        """A predicate matching rows whose ``surf_type`` is in this category."""
        return is_in("surf_type", self.surfaces)


@dataclass(frozen=True)
class GradingRules:
    """Grading rules for paved and unpaved surfaces. Other surfaces and values outside all bands get a null grade."""

    paved: SurfaceBands
    unpaved: SurfaceBands

    @property
    def by_prefix(self) -> dict[str, SurfaceBands]:
        """The bands of each surface category, keyed by report column prefix."""
        return {"p": self.paved, "up": self.unpaved}

    def grade(self, total_ticks: str, count: str) -> str:
        """Build an expression for the grade name of a row whose mean index is ``total_ticks / count``."""
        return case_when(
            (f"{bands.applies} AND {band.holds(total_ticks, count)}", f"'{grade}'")
            for bands in self.by_prefix.values()
            for grade, band in bands.by_grade.items()
        )


# Thresholds between good, fair, poor and bad. Lower is better for roughness (IRI, m/km); higher is better for PCI.
PAVED_IRI_LIMITS = (4, 8, 12)
UNPAVED_IRI_LIMITS = (10, 12, 16)
PCI_LIMITS = (70, 55, 40)


def iri_grading(
    paved_limits: Sequence[float] = PAVED_IRI_LIMITS,
    unpaved_limits: Sequence[float] = UNPAVED_IRI_LIMITS,
    paved_surfaces: Sequence[int] = PAVED,
    unpaved_surfaces: Sequence[int] = UNPAVED,
) -> GradingRules:
    """Build roughness (IRI) grading rules from thresholds and surface codes. The worse half of "fair" is marginal."""

    def build_bands(
        surfaces: Sequence[int], good: float, fair: float, poor: float
    ) -> SurfaceBands:
        marginal = Band((good + fair) / 2, fair, includes_low=True)
        return SurfaceBands(
            surfaces,
            Band(high=good),
            Band(good, fair),
            Band(fair, poor),
            Band(low=poor),
            marginal,
        )

    return GradingRules(
        build_bands(paved_surfaces, *paved_limits),
        build_bands(unpaved_surfaces, *unpaved_limits),
    )


def pci_grading(
    limits: Sequence[float] = PCI_LIMITS,
    paved_surfaces: Sequence[int] = PAVED,
    unpaved_surfaces: Sequence[int] = UNPAVED,
    with_poor: bool = False,
) -> GradingRules:
    """Build pavement condition index (PCI) grading rules, using the same thresholds for all surfaces.

    The published reports leave "poor" empty, so ratings in that range are ungraded unless ``with_poor`` is set.
    """
    good, fair, poor = limits
    poor_band = Band(poor, fair) if with_poor else Band(fair, poor)
    bands = SurfaceBands(
        paved_surfaces, Band(low=good), Band(fair, good), poor_band, Band(high=poor)
    )
    return GradingRules(bands, replace(bands, surfaces=unpaved_surfaces))


IRI_GRADING = iri_grading()
PCI_GRADING = pci_grading()
PCI_GRADING_WITH_POOR = pci_grading(with_poor=True)
