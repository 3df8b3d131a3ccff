"""Definitions of the 19 condition and inventory marts and their transformations.

In a mart's name, ``pok`` means graded on the budget programme's roughness index, ``lane`` means
lane-kilometres, and ``sk`` means scaled to the route's official length.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chainage.functions.grades import IRI_GRADING, PCI_GRADING, GradingRules
from chainage.keys import ROUTE_KEY, ROUTE_YEAR_KEY
from chainage.plans import condition, inventory, network
from chainage.session import utc_now
from chainage.sinks.table import ParquetTable
from chainage.sinks.warehouse import Warehouse
from chainage.sources.catalog import SurveyData

INVENTORY = "road_inventory"
ROUGHNESS = "roughness"
PAVEMENT = "pavement_condition"

# Intermediate datasets that base marts are computed from, in addition to the inventory itself.
LANES = "lane totals"
SEGMENTS = "measured segments"
INTERVALS = "rated intervals"
SECTIONS = "cross sections"

_LENGTH_COLUMNS = [
    *condition.LENGTH_COLUMNS,
    *condition.MARGINAL_LENGTH_COLUMNS,
    *inventory.WIDTH_CLASSES,
    *inventory.LAYOUT_CLASSES,
    *inventory.PAVEMENT_CLASSES,
]


@dataclass(frozen=True)
class MartOptions:
    """Options for computing the marts. The defaults reproduce the published figures.

    ``as_of`` is the effective timestamp for official lengths and assignments; it defaults to the computation time.
    ``lane_rule`` is how the maximum-roughness mart aggregates lanes: ``mean`` as published, or ``max`` for the worst.
    ``convert_pci_stations`` converts the stations of pavement ratings for routes that were surveyed in kilometres.
    ``org_units`` adds the work unit and office to every condition mart instead of just one.
    """

    as_of: datetime | None = None
    lane_rule: str = "mean"
    iri_grading: GradingRules = IRI_GRADING
    pci_grading: GradingRules = PCI_GRADING
    convert_pci_stations: bool = False
    org_units: bool = False

    def __post_init__(self) -> None:
        if self.lane_rule not in condition.LANE_RULES:
            raise ValueError(f"the lane rule is mean or max, not {self.lane_rule!r}")

    @property
    def moment(self) -> datetime:
        return self.as_of or utc_now()

    def index(self, name: str) -> condition.ConditionIndex:
        return condition.ConditionIndex(
            name, self.pci_grading if name == "pci" else self.iri_grading
        )


@dataclass(frozen=True)
class MartContext:
    """Inputs available to a mart's transformation in addition to its source DataFrame."""

    index: condition.ConditionIndex | None
    data: SurveyData
    options: MartOptions


@dataclass(frozen=True)
class Mart:
    """A route-level table built by applying ``recipe`` to ``source``, an intermediate dataset or another mart.

    A condition mart is graded on ``index``. With ``org_units``, it includes each route's work unit and office.
    """

    name: str
    survey: str
    source: str
    recipe: Callable[[DataFrame, MartContext], DataFrame]
    index: str | None = None
    org_units: bool = False

    @property
    def is_yearly(self) -> bool:
        """Whether the mart holds one semester per year. Only roughness is reported twice a year."""
        return self.survey != ROUGHNESS

    @property
    def is_derived(self) -> bool:
        return self.source in MARTS

    @property
    def key(self) -> list[str]:
        return ROUTE_YEAR_KEY if self.is_yearly else ROUTE_KEY

    def table(self, warehouse: Warehouse) -> ParquetTable:
        return warehouse.route_table(
            self.name, [name for name in self.key if name != "linkid"]
        )

    def compute(
        self, source_df: DataFrame, data: SurveyData, options: MartOptions
    ) -> DataFrame:
        """Compute the mart's rows for each period in ``source_df``."""
        index = self.index and options.index(self.index)
        mart_df = self.recipe(source_df, MartContext(index, data, options))
        if not (self.org_units or (options.org_units and index)):
            return mart_df
        assignments_df = data.table("route_assignments")
        provinces_df = data.table("provinces")
        return network.with_org_units(
            mart_df, assignments_df, provinces_df, options.moment
        ).drop("office_source")


def _build_lane_condition(totals: DataFrame, given: MartContext) -> DataFrame:
    return condition.lane_condition(totals, given.index.name)


def _build_mean_condition(segments: DataFrame, given: MartContext) -> DataFrame:
    return condition.centreline_condition(segments, given.index)


def _build_max_condition(segments: DataFrame, given: MartContext) -> DataFrame:
    return condition.centreline_condition(segments, given.index, route_rule="max")


def _build_lane_rule_condition(segments: DataFrame, given: MartContext) -> DataFrame:
    return condition.condition_by_lane_rule(
        segments, given.options.lane_rule, given.index
    )


def _make_length_by_class_builder(
    classes: Mapping[str, str],
) -> Callable[[DataFrame, MartContext], DataFrame]:
    return lambda df, _: inventory.length_by_class(df, classes)


def _build_official_length_mart(parent: DataFrame, given: MartContext) -> DataFrame:
    length_columns = [name for name in parent.columns if name in _LENGTH_COLUMNS]
    return network.scale_to_official_length(
        parent, length_columns, given.data.table("road_network"), given.options.moment
    )


MARTS = {
    mart.name: mart
    for mart in (
        Mart("condition_lane_iri", ROUGHNESS, LANES, _build_lane_condition, "iri"),
        Mart(
            "condition_lane_iri_pok",
            ROUGHNESS,
            LANES,
            _build_lane_condition,
            "iri_pok",
            org_units=True,
        ),
        Mart("condition_mean_iri", ROUGHNESS, SEGMENTS, _build_mean_condition, "iri"),
        Mart(
            "condition_mean_iri_pok",
            ROUGHNESS,
            SEGMENTS,
            _build_mean_condition,
            "iri_pok",
        ),
        Mart(
            "condition_max_iri", ROUGHNESS, SEGMENTS, _build_lane_rule_condition, "iri"
        ),
        Mart(
            "condition_mean_iri_sk",
            ROUGHNESS,
            "condition_mean_iri",
            _build_official_length_mart,
        ),
        Mart(
            "condition_mean_iri_pok_sk",
            ROUGHNESS,
            "condition_mean_iri_pok",
            _build_official_length_mart,
        ),
        Mart(
            "condition_max_iri_sk",
            ROUGHNESS,
            "condition_max_iri",
            _build_official_length_mart,
        ),
        Mart("condition_mean_pci", PAVEMENT, INTERVALS, _build_mean_condition, "pci"),
        Mart("condition_max_pci", PAVEMENT, INTERVALS, _build_max_condition, "pci"),
        Mart(
            "condition_mean_pci_sk",
            PAVEMENT,
            "condition_mean_pci",
            _build_official_length_mart,
        ),
        Mart(
            "condition_max_pci_sk",
            PAVEMENT,
            "condition_max_pci",
            _build_official_length_mart,
        ),
        Mart(
            "width_summary",
            INVENTORY,
            SECTIONS,
            lambda df, _: inventory.length_by_width(df),
        ),
        Mart(
            "width_summary_sk", INVENTORY, "width_summary", _build_official_length_mart
        ),
        Mart(
            "road_type_summary",
            INVENTORY,
            SECTIONS,
            _make_length_by_class_builder(inventory.LAYOUT_CLASSES),
        ),
        Mart(
            "road_type_summary_sk",
            INVENTORY,
            "road_type_summary",
            _build_official_length_mart,
        ),
        Mart(
            "pavement_summary",
            INVENTORY,
            SECTIONS,
            _make_length_by_class_builder(inventory.PAVEMENT_CLASSES),
        ),
        Mart(
            "pavement_summary_lane",
            INVENTORY,
            INVENTORY,
            lambda df, _: inventory.pavement_lane_summary(df),
        ),
        Mart(
            "pavement_summary_sk",
            INVENTORY,
            "pavement_summary",
            _build_official_length_mart,
        ),
    )
}

# Every mart depends on the inventory, so an inventory change affects them all.
MART_GROUPS = {
    "all": list(MARTS),
    "roughness": [name for name, mart in MARTS.items() if mart.survey == ROUGHNESS],
    "pavement": [name for name, mart in MARTS.items() if mart.survey == PAVEMENT],
}


def select_marts(selection: str | Iterable[str]) -> list[Mart]:
    """Resolve ``selection``, given as mart names or ``MART_GROUPS`` keys, to a list of marts."""
    requested = [selection] if isinstance(selection, str) else selection
    names = {name for item in requested for name in MART_GROUPS.get(item, [item])}
    unknown = sorted(names - set(MARTS))
    if unknown or not names:
        raise ValueError(
            f"unknown marts: {', '.join(unknown)}" if unknown else "no mart is selected"
        )
    return [mart for name, mart in MARTS.items() if name in names]
