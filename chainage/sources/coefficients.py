"""The engineering lookup tables: day factors, flow bands, curves and correction matrices.

Their size is independent of the road network. They are collected once, with a row limit, and
inlined as literals in query plans, so a lookup needs neither a join nor a broadcast.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from chainage.errors import CoefficientError
from chainage.session import collect_bounded

MAX_COEFFICIENT_ROWS = 20_000

CoefficientRow = dict[str, Any]


class Coefficients:
    """A collection of small lookup tables, keyed by ``lookup_name``.

    Each entry is a dict with lowercase column names as keys. Null and NaN values are omitted.
    """

    def __init__(self, rows: Iterable[Mapping[str, Any]]):
        self._lookups: dict[str, list[CoefficientRow]] = defaultdict(list)
        self._columns: dict[str, set[str]] = defaultdict(set)
        for row in rows:
            record = {
                name.lower(): value
                for name, value in row.items()
                if name.lower() != "objectid"
            }
            lookup_name = record.pop("lookup_name")
            self._columns[lookup_name].update(record)
            self._lookups[lookup_name].append(
                {name: value for name, value in record.items() if _has_value(value)}
            )

    @classmethod
    def read(cls, df: DataFrame) -> "Coefficients":
        """Load the lookups from a single combined table."""
        return cls(
            row.asDict()
            for row in collect_bounded(df, MAX_COEFFICIENT_ROWS, "coefficient rows")
        )

    @classmethod
    def read_separate(cls, **tables: DataFrame) -> "Coefficients":
        """Load each lookup from its own table, using the keyword as the lookup name."""
        return cls(
            {**row.asDict(), "lookup_name": lookup_name}
            for lookup_name, df in tables.items()
            for row in collect_bounded(
                df, MAX_COEFFICIENT_ROWS, f"rows in lookup {lookup_name}"
            )
        )

    def entries(self, lookup_name: str) -> list[CoefficientRow]:
        """Return all entries of a lookup."""
        return self._lookups.get(lookup_name, [])

    def columns(self, lookup_name: str) -> set[str]:
        """Return the columns of a lookup's source table, including those that are entirely null."""
        return self._columns.get(lookup_name, set())

    def keyed(self, lookup_name: str, *key_columns: str) -> dict[tuple, CoefficientRow]:
        """Index entries by ``key_columns``, sorted by key. Skip keys containing nulls and raise on duplicates."""
        entries_by_key: dict[tuple, CoefficientRow] = {}
        for entry in self.entries(lookup_name):
            key = tuple(entry.get(name) for name in key_columns)
            if key in entries_by_key:
                raise CoefficientError(
                    f"lookup {lookup_name} has two rows for {dict(zip(key_columns, key))}"
                )
            if None not in key:
                entries_by_key[key] = entry
        return dict(sorted(entries_by_key.items()))


def read_damage_factors(path: str | None = None) -> dict[str, float]:
    """Read the standard axles per vehicle for each class from a JSON file. Defaults to the national factors."""
    source = (
        Path(path) if path else resources.files(__package__) / "damage_factors.json"
    )
    return {
        name.lower(): float(factor)
        for name, factor in json.loads(source.read_text()).items()
    }


def _has_value(value: Any) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))
