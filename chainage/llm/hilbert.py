"""Compute the Hilbert curve index of a grid cell as a SQL expression.

The curve visits the sub-cubes of a cube in Gray-code order, each rotated and reflected so that its exit is
adjacent to the next one's entry (Hamilton, "Compact Hilbert Indices", 2006). The orientations are the
states of a small finite-state machine that consumes one bit of every coordinate per step.
"""

from collections.abc import Sequence

MAX_DIMENSIONS = 5


def hilbert_index(coordinates: Sequence[str], bits: int) -> str:
    """Return SQL for the Hilbert index of the cell at the integer ``coordinates``, each ``bits`` bits wide."""
    ndim = len(coordinates)
    if not 1 <= ndim <= MAX_DIMENSIONS or not 1 <= bits <= 62 // ndim:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 62 bits in all"
        )
    num_corners = 1 << ndim
    transitions = ", ".join(
        str(_state_transition(state, corner, ndim))
        for state in range(ndim * num_corners)
        for corner in range(num_corners)
    )
    corner_expr = " + ".join(
        f"{1 << axis} * getbit(bigint({value}), level)"
        for axis, value in enumerate(coordinates)
    )
    transition_expr = f"array({transitions})[at.state * {num_corners} + {corner_expr}]"
    return f"""aggregate(
        sequence({bits - 1}, 0), named_struct('state', 0, 'index', 0L),
        (at, level) -> named_struct(
            'state', shiftright({transition_expr}, {ndim}), 'index', at.index * {num_corners} + {transition_expr} % {num_corners}),
        at -> at.index)"""


def _state_transition(state: int, corner: int, ndim: int) -> int:
    """Return the next state in the high bits and the visit order of the sub-cube at ``corner`` in the low ``ndim`` bits.

    A state packs the axis along which the curve crosses its cube (high bits) and its entry corner (low bits).
    """
    axis, entry = divmod(state, 1 << ndim)
    code = _rotate_left(corner ^ entry, -(axis + 1), ndim)
    rank = next(rank for rank in range(1 << ndim) if _gray_code(rank) == code)
    subcube_entry = _gray_code((rank - 1) & ~1) if rank else 0
    subcube_axis = _count_trailing_ones((rank - 1) | 1) if rank else 0
    axis, entry = (axis + subcube_axis + 1) % ndim, entry ^ _rotate_left(
        subcube_entry, axis + 1, ndim
    )
    return (axis << ndim | entry) << ndim | rank


def _gray_code(value: int) -> int:
    return value ^ value >> 1


def _count_trailing_ones(value: int) -> int:
    return (value ^ value + 1).bit_length() - 1


def _rotate_left(value: int, shift: int, width: int) -> int:
    shift %= width
    return (value << shift | value >> width - shift) & (1 << width) - 1
