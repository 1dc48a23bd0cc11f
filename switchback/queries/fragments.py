"""DuckDB SQL fragments shared by the query definitions. The definitions use timezone-naive UTC timestamps."""

from __future__ import annotations

from switchback.schemas import POINT_MEASURES

POINT_COLUMNS_SQL = f"""file_name, activity_type,
    {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in POINT_MEASURES)},
    timezone('UTC', time) AS time"""

STORED_POINTS_SQL = f"SELECT row_no, {POINT_COLUMNS_SQL} FROM track_points"

DISTINCT_FIXES_SQL = """
SELECT DISTINCT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN isfinite(ele) THEN ele END AS ele,
    timezone('UTC', time) AS time, timezone('UTC', received_at) AS received_at)
FROM gps_fixes"""

SHORT_LABEL_SQL = """CASE coalesce(activity_type, '')
    WHEN 'Ride' THEN 'Road' WHEN 'VirtualRide' THEN 'Virtual' WHEN 'GravelRide' THEN 'Gravel'
    WHEN 'MountainBikeRide' THEN 'MTB' WHEN 'TrailRun' THEN 'Trail' WHEN 'EBikeRide' THEN 'E-Bike'
    WHEN '' THEN 'Other' ELSE activity_type END"""

USABLE_POSITION_SQL = (
    "(abs(lat) <= 85 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0))"
)

CELL_COLUMNS_SQL = (
    "floor(lat * 200)::INT AS cell_lat, floor(lon * 200)::INT AS cell_lon"
)

TOTAL_AGGREGATES_SQL = """count(file_name) AS n_activities, coalesce(sum(total_distance_km), 0) AS total_km,
    coalesce(sum(total_dplus_m), 0) AS total_dplus_m, coalesce(sum(duration_h), 0) AS total_h"""

FILE_OWNERS_SQL = """
SELECT file_name, min(athlete_id) AS athlete_id FROM activity_uploads
GROUP BY file_name HAVING count(DISTINCT athlete_id) = 1"""


def paris_date_sql(timestamp: str) -> str:
    """Return a SQL expression for the local date of `timestamp` in Europe/Paris."""
    return f"timezone('Europe/Paris', timezone('UTC', {timestamp}))::DATE"


def seconds_between_sql(start: str, end: str) -> str:
    """Return a SQL expression for the seconds elapsed from `start` to `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def haversine_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return a SQL expression for the great-circle distance between two points, in metres."""
    return f"""2 * 6378137 * asin(sqrt(least(1, abs(pow(sin(radians({lat} - {other_lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({lon} - {other_lon}) / 2), 2)))))"""
