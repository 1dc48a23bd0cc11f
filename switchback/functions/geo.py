"""Geographic distances and spatial grids for binning positions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchback.functions.sql import double, alias_columns

EARTH_RADIUS_M = 6_378_137
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
# Use the planar approximation when neither coordinate differs by more than this.
MAX_PLANAR_DEGREES = 0.2
# Latitude limit of Web Mercator maps.
MAX_MAP_LATITUDE = 85
CELLS_PER_DEGREE = 200

CELL_ID_ROW_STRIDE = 2**17
CELL_ID = f"BIGINT(cell_lat) * {CELL_ID_ROW_STRIDE} + cell_lon"
"""SQL expression for a unique grid cell id, in row-major order: west to east, then south to north."""


def ground_distance(lat: str, lon: str, previous_lat: str, previous_lon: str) -> Column:
    """Return the distance in metres from the previous position, ignoring elevation.

    Uses a planar approximation for short distances and the haversine formula for long ones.
    """
    delta_lat = f"({lat} - ({previous_lat}))"
    delta_lon = f"({lon} - ({previous_lon}))"
    return F.expr(
        f"""IF(greatest(abs({delta_lat}), abs({delta_lon})) > {double(MAX_PLANAR_DEGREES)},
               {_haversine_sql(lat, lon, previous_lat, previous_lon)},
               {double(METRES_PER_DEGREE)} * sqrt(pow({delta_lat}, 2) + pow({delta_lon} * cos(radians({lat})), 2)))"""
    )


def haversine_distance(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance in metres."""
    return F.expr(_haversine_sql(lat, lon, other_lat, other_lon))


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether the position is within map bounds and not (0, 0). The result is never null.

    GPS receivers report (0, 0) when they have no fix.
    """
    return F.expr(
        f"(abs({lat}) <= {MAX_MAP_LATITUDE} AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0)) IS TRUE"
    )


def grid_cell(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Return `cell_lat` and `cell_lon` for a valid position. Cells span about 550 m from north to south."""
    return alias_columns(
        cell_lat=f"INT(floor(({lat}) * {CELLS_PER_DEGREE}))",
        cell_lon=f"INT(floor(({lon}) * {CELLS_PER_DEGREE}))",
    )


def mercator_tile(zoom: int, lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Return the Web Mercator `tile_x` and `tile_y` for a valid position."""
    tiles_per_axis = 2**zoom
    return alias_columns(
        tile_x=f"INT(least(floor({tiles_per_axis} * ({lon} + 180) / 360), {tiles_per_axis - 1}))",
        tile_y=f"INT(floor({tiles_per_axis} * (1 - asinh(tan(radians({lat}))) / pi()) / 2))",
    )


def to_ecef(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Return Earth-centred `x`, `y` and `z` coordinates in metres, which are continuous across the antimeridian."""
    return alias_columns(
        x=f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))",
        y=f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))",
        z=f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    )


def _haversine_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    half_chord_squared = f"""pow(sin(radians({lat} - ({other_lat})) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({lon} - ({other_lon})) / 2), 2)"""
    # Rounding error can push the term just outside [0, 1]. Unlike least and greatest, abs propagates nulls.
    return f"{2 * EARTH_RADIUS_M} * atan2(sqrt(abs({half_chord_squared})), sqrt(abs(1 - ({half_chord_squared}))))"
