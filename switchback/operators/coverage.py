"""Spatial coverage aggregations: heatmap tiles and contiguous explored regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import (
    CELL_ID,
    CELL_ID_ROW_STRIDE,
    grid_cell,
    is_valid_position,
    mercator_tile,
)
from switchback.functions.sql import alias_columns
from switchback.operators.components import connected_components, with_component
from switchback.scratch import materialize

HEATMAP_ZOOMS = (5, 8, 11, 14)


def heatmap_tiles(points: DataFrame, zooms: Sequence[int] = HEATMAP_ZOOMS) -> DataFrame:
    """Count points and activities per web map tile, with `intensity` relative to the busiest tile at its zoom."""
    max_zoom = max(zooms)
    visits = (
        points.filter(is_valid_position())
        .groupBy("file_name", *mercator_tile(max_zoom))
        .count()
    )
    # Count points once, at the maximum zoom, then roll up. Each lower zoom level halves the tile coordinates.
    tiles = (
        visits.selectExpr(
            "*", f"explode(array({', '.join(f'{zoom:d}' for zoom in zooms)})) AS zoom"
        )
        .groupBy(
            "zoom",
            *alias_columns(
                tile_x=f"tile_x >> ({max_zoom} - zoom)",
                tile_y=f"tile_y >> ({max_zoom} - zoom)",
            ),
        )
        .agg(
            *alias_columns(
                n_points="sum(count)", n_activities="count(DISTINCT file_name)"
            )
        )
    )
    tiles = materialize(tiles, "tiles")
    max_per_zoom = tiles.groupBy("zoom").agg(
        *alias_columns(busiest="max(n_activities)")
    )
    return tiles.join(F.broadcast(max_per_zoom), "zoom").selectExpr(
        *tiles.columns, "n_activities / busiest AS intensity"
    )


def cell_visits(points: DataFrame) -> DataFrame:
    """Count points with a valid position per activity and grid cell."""
    visits = (
        points.filter(is_valid_position())
        .groupBy("file_name", *grid_cell())
        .agg(*alias_columns(n_points="count(*)"))
    )
    return visits.selectExpr("*", f"{CELL_ID} AS cell")


def explored_regions(points: DataFrame) -> DataFrame:
    """Return the size, visit counts and bounding box of each region of visited cells connected by edge or corner.

    A region is identified by its anchor, the westernmost of its southernmost cells.
    """
    visits = materialize(cell_visits(points), "visits")
    cells = visits.select("cell").distinct()
    # Only the east and three north neighbours are needed. The other four are covered by symmetry.
    forward_neighbours_sql = f"array(cell + 1, cell + {CELL_ID_ROW_STRIDE - 1}, cell + {CELL_ID_ROW_STRIDE}, cell + {CELL_ID_ROW_STRIDE + 1})"
    neighbours = cells.selectExpr(
        "cell AS origin", f"explode({forward_neighbours_sql}) AS neighbour"
    )
    edges = neighbours.join(cells.toDF("neighbour"), "neighbour")
    regions = with_component(visits, "cell", connected_components(edges)).groupBy(
        "component"
    )
    return regions.agg(
        *alias_columns(
            anchor_lat="min(cell_lat)",
            anchor_lon="min_by(cell_lon, cell)",
            n_cells="count(DISTINCT cell)",
            n_points="sum(n_points)",
            n_activities="count(DISTINCT file_name)",
            max_cell_lat="max(cell_lat)",
            min_cell_lon="min(cell_lon)",
            max_cell_lon="max(cell_lon)",
        )
    ).drop("component")
