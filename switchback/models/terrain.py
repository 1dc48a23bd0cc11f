"""Terrain elevation model fitted from recorded points.

The model is a table of mean altitudes on nested grids, from cells of about 50 m up to a single global
cell. An estimate starts at the coarsest level and blends in each finer cell's mean, weighted by its point
count, so it is precise on well-covered roads and still defined where there is no nearby data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.sql import alias_columns
from switchback.scratch import materialize

FINEST_CELLS_PER_DEGREE = 2048
# Number of times the finest resolution is halved at each level. The last level is a single global cell.
LEVELS = (0, 2, 3, 4, 5, 6, 7, 8, 10, 12, 20)

_FINEST_CELL_KEY = ["row", "col"]
_CELL_KEY = ["level", "cell_row", "cell_col"]


def fit_terrain(points: DataFrame) -> DataFrame:
    """Build the terrain table from points with a valid position and an altitude.

    Coarser levels weight all finest-level cells equally, so a densely sampled street does not bias the mean.
    """
    finest_cells = (
        _with_finest_cell(points)
        .groupBy(*_FINEST_CELL_KEY)
        .agg(*alias_columns(mean_m="avg(altitude_m)", n_points="count(*)"))
    )
    return (
        _explode_levels(finest_cells)
        .groupBy(*_CELL_KEY)
        .agg(*alias_columns(mean_m="avg(mean_m)", n_points="sum(n_points)"))
    )


def estimate_altitudes(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Add `estimated_m` to stored points with a valid position. It is null only if `terrain` is empty."""
    weighted_mean_sql = "coalesce((cell.n_points * cell.mean_m + estimate) / (cell.n_points + 1), cell.mean_m)"
    coarse_to_fine_sql = (
        "sort_array(collect_list(struct(level, mean_m, n_points)), false)"
    )
    points_with_cell = _with_finest_cell(points)
    estimates = (
        _explode_levels(points_with_cell.select(*_FINEST_CELL_KEY).distinct())
        .join(terrain, _CELL_KEY)
        .groupBy(*_FINEST_CELL_KEY)
        .agg(
            *alias_columns(
                estimated_m=f"round(aggregate({coarse_to_fine_sql}, DOUBLE(NULL), (estimate, cell) -> {weighted_mean_sql}), 6)"
            )
        )
    )
    return points_with_cell.join(
        materialize(estimates, "altitudes"), _FINEST_CELL_KEY, "left"
    ).drop(*_FINEST_CELL_KEY)


def _with_finest_cell(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*",
        f"INT(floor((lat + 90) * {FINEST_CELLS_PER_DEGREE})) AS row",
        f"INT(floor((lon + 180) * {FINEST_CELLS_PER_DEGREE})) AS col",
    )


def _explode_levels(finest_cells: DataFrame) -> DataFrame:
    exploded = finest_cells.selectExpr(
        "*", f"explode(array({', '.join(map(str, LEVELS))})) AS level"
    )
    return exploded.selectExpr(
        "*", "row >> level AS cell_row", "col >> level AS cell_col"
    )
