"""Hilbert curve ordering, which clusters rows so that any contiguous run has narrow ranges in two columns."""

import json
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, shiftright

# The curve fills a square of side `GRID_SIZE`. Each lookup consumes `_STEP_BITS` bits of both coordinates.
SIDE_BITS, _STEP_BITS = 16, 4
GRID_SIZE = 1 << SIDE_BITS
_STEP_SIDE = 1 << _STEP_BITS
_STEP_CELLS = 1 << 2 * _STEP_BITS


def hilbert_index(x: Column, y: Column) -> Column:
    """Return a cell's index on the Hilbert curve. Both coordinates must be integers in `[0, GRID_SIZE)`.

    Unlike in Z-order, consecutive cells are always adjacent, so no jump widens the min/max ranges of a run.
    """
    transitions = from_json(lit(json.dumps(_build_transition_table())), "array<int>")
    index = lit(0).cast("long")
    orientation = lit(0)
    for shift in reversed(range(0, SIDE_BITS, _STEP_BITS)):
        column, row = (
            shiftright(coord.cast("int"), shift) % _STEP_SIDE for coord in (x, y)
        )
        transition = transitions[orientation + column * _STEP_SIDE + row]
        index = index * _STEP_CELLS + transition % _STEP_CELLS
        orientation = transition.bitwiseAND(-_STEP_CELLS)
    return index


@cache
def _build_transition_table() -> list[int]:
    """Map each (orientation, cell) to the next orientation and the cell's rank, packed into one integer."""
    transitions = []
    for is_mirrored, is_swapped, x, y in product(
        (0, 1), (0, 1), range(_STEP_SIDE), range(_STEP_SIDE)
    ):
        rank = 0
        for bit in reversed(range(_STEP_BITS)):
            x_bit, y_bit = (
                (coord >> bit & 1) ^ is_mirrored
                for coord in ((y, x) if is_swapped else (x, y))
            )
            rank = 4 * rank + (3 * x_bit ^ y_bit)
            if not y_bit:
                is_mirrored, is_swapped = is_mirrored ^ x_bit, is_swapped ^ 1
        transitions.append((2 * is_mirrored + is_swapped) * _STEP_CELLS + rank)
    return transitions
