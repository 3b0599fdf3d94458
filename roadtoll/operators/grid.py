"""Neighbourhood sums and connected components on a grid. Cells are adjacent if they share an edge or a corner."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadtoll.sources.scratch import materialize

# Row and column indices from -32767 to 32766 are packed into one cell id that sorts in row-major order.
INDEX_BITS = 16
INDEX_OFFSET = 1 << (INDEX_BITS - 1)
GRID_WIDTH = 1 << INDEX_BITS
# Components are merged within tiles of 128 cells per side, then 2,048, then the whole grid.
TILE_SIDES = (1 << 7, 1 << 11, GRID_WIDTH)


def with_neighbourhood_sum(
    cells: DataFrame, index_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over each cell and its eight neighbours."""
    row, column = index_cols
    neighbourhood_sums = (
        cells.withColumn(row, expr(f"explode(sequence({row} - 1, {row} + 1))"))
        .withColumn(column, expr(f"explode(sequence({column} - 1, {column} + 1))"))
        .groupBy(row, column)
        .agg(F.sum(value_col).alias(output_col))
    )
    return cells.join(neighbourhood_sums, [row, column])


def find_connected_components(
    cells: DataFrame, index_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per connected component, with its minimum cell and the sums of `count_cols`.

    Each tile is merged independently. Components that don't reach the tile boundary are complete; the rest
    are reduced to their boundary and root cells and passed to the next tile size. Three passes therefore handle
    components of any size, and task size is bounded by the tile geometry regardless of the data.
    """
    row, column = index_cols
    cell_id_sql = (
        f"({row} + {INDEX_OFFSET}L) * {GRID_WIDTH} + {column} + {INDEX_OFFSET}"
    )
    pending = cells.selectExpr(
        f"{cell_id_sql} AS cell", f"{cell_id_sql} AS area", *count_cols
    )
    schema = (
        ", ".join(f"{name} bigint" for name in pending.columns)
        + ", reaches_rim boolean"
    )

    completed = []
    for tile_size in TILE_SIDES:
        tiled = pending.selectExpr(
            "*",
            f"cell DIV {GRID_WIDTH * tile_size} AS tile_row",
            f"cell % {GRID_WIDTH} DIV {tile_size} AS tile_column",
        )
        merged = tiled.groupBy("tile_row", "tile_column").applyInPandas(
            _make_tile_merger(tile_size, count_cols), schema
        )
        if tile_size < GRID_WIDTH:
            merged = materialize(merged)
        completed.append(merged.where("NOT reaches_rim"))
        pending = merged.where("reaches_rim")

    return reduce(DataFrame.union, completed).selectExpr(
        f"CAST(area DIV {GRID_WIDTH} - {INDEX_OFFSET} AS int) AS {row}",
        f"CAST(area % {GRID_WIDTH} - {INDEX_OFFSET} AS int) AS {column}",
        *count_cols,
    )


def _make_tile_merger(
    tile_size: int, count_cols: Sequence[str]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-tile union-find function as a closure, so executors don't need this package installed."""

    def merge_tile(tile: pd.DataFrame) -> pd.DataFrame:
        component_by_cell = dict(zip(tile["cell"].tolist(), tile["area"].tolist()))
        parent = {component: component for component in component_by_cell.values()}

        def find_root(component: int) -> int:
            while parent[component] != component:
                parent[component] = parent[parent[component]]
                component = parent[component]
            return component

        for cell, component in component_by_cell.items():
            for offset in (1, GRID_WIDTH - 1, GRID_WIDTH, GRID_WIDTH + 1):
                if cell + offset in component_by_cell:
                    min_root, max_root = sorted(
                        (
                            find_root(component),
                            find_root(component_by_cell[cell + offset]),
                        )
                    )
                    parent[max_root] = min_root

        roots = tile["area"].map(find_root)
        rows, columns = np.divmod(tile["cell"], GRID_WIDTH)
        on_boundary = (rows % tile_size).isin((0, tile_size - 1)) | (
            columns % tile_size
        ).isin((0, tile_size - 1))
        # Interior cells have no neighbours outside the tile, so collapse them into their component's root cell.
        collapsed = tile.assign(cell=tile["cell"].where(on_boundary, roots), area=roots)
        aggregated = collapsed.groupby(["cell", "area"], as_index=False)[
            list(count_cols)
        ].sum()
        return aggregated.assign(
            reaches_rim=aggregated["area"].isin(roots[on_boundary])
        )

    return merge_tile
