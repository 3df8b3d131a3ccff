"""Fixed-point arithmetic on survey values.

Lengths, widths and indexes have four decimal places, and a mean often falls exactly on a grade threshold,
where floating-point error could change the grade. Storing values as integer ten-thousandths ("ticks") keeps
sums exact and independent of row order, and is much cheaper than Spark's high-precision decimal sums.
"""

TICKS_PER_UNIT = 10_000


def to_ticks(value: str) -> str:
    """Convert a value with up to four decimal places to integer ticks."""
    return f"bigint(rint(double({value}) * {TICKS_PER_UNIT}))"


def from_ticks(ticks: str) -> str:
    """Convert ticks to a double in the original unit."""
    return f"(({ticks}) / {TICKS_PER_UNIT}D)"


def mean_from_ticks(total_ticks: str, count: str) -> str:
    """Return the mean, in the original unit, of ``count`` values summing to ``total_ticks``; null if ``count`` is 0."""
    return f"try_divide({total_ticks}, ({count}) * {TICKS_PER_UNIT}D)"


def overlap_ticks(left: tuple[str, str], right: tuple[str, str]) -> str:
    """Return the intersection length, in ticks, of two overlapping ``(start, end)`` intervals."""
    start = f"greatest({left[0]}, {right[0]})"
    end = f"least({left[1]}, {right[1]})"
    return f"({to_ticks(end)} - {to_ticks(start)})"


def scalar_to_ticks(value: float) -> int:
    """Convert a Python number to ticks."""
    return round(value * TICKS_PER_UNIT)
