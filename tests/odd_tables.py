"""Synthetic input tables with frequent invalid values, ties and data skew. Malformed text is intentional."""

from __future__ import annotations

import csv
import io
import math
import random
from pathlib import Path

from switchback.schemas import POINT
from tests.building import at, append_to_table, numbered

# Small enough to split the larger groups in these tables across multiple blocks.
SMALL_BLOCK_ROWS = 24

_LABELS = [
    "Ride",
    "Ride",
    "Run",
    "Hike",
    "TrailRun",
    "ride",
    "Run ",
    "",
    None,
    "Ski, free",
]
_NAMES = [
    'a "quoted", name',
    " padded ",
    "_draft",
    "#1",
    "été",
    "e\u0301te\u0301",
    "Z",
    "z",
    "🚲",
    "ｚ",
    "back\\slash",
]
# Start points inside and at the edge of the usual map bounds, near longitudes 0 and 180, and south of the equator.
_ORIGINS = [
    (45.0, 3.0),
    (45.0, 3.0),
    (50.99, 4.99),
    (47.0, -0.01),
    (-16.3, 179.99),
    (-33.0, -70.0),
]
_SECONDS_PER_DAY = 86_400
# Covers both DST transitions, a year boundary, and start times that are equal or exactly four weeks apart.
_START_DAYS = [0, 0, 0, 7, 14, 28, 56, 75, 285, 351, 366, -15, -200]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    file_names = [f"{name}.gpx" for name in [*_NAMES, *range(30)]]
    rows = [
        row
        for name in file_names
        for row in _generate_recording(rng, name, rng.choice([1, 2, 40, 60, 90]))
    ]
    rows += [
        row for _ in range(8) for row in _generate_recording(rng, "activity.gpx", 150)
    ]
    rows += [
        {**row, "time": at(0)}
        for row in _generate_recording(rng, "stuck clock.gpx", 100)
    ]
    for null_cols in (["time"], ["altitude_m"], ["distance_m"], ["lat", "lon"]):
        rows += [
            {**row, **dict.fromkeys(null_cols)}
            for row in _generate_recording(rng, f"no {null_cols[0]}.gpx", 70, "Ride")
        ]
    rows += [
        {**row, "time": at(5) if i == 50 else None}
        for i, row in enumerate(_generate_recording(rng, "one time.gpx", 70))
    ]
    original = _generate_recording(rng, "", 80, "Run")
    rows += [
        {**row, "file_name": f"copy {i}.gpx"} for i in range(3) for row in original
    ]
    track_points = numbered(rows)
    append_to_table(
        data_dir, "track_points", rng.sample(track_points, len(track_points))
    )
    append_to_table(data_dir, "point_revisions", _generate_revisions(rng, file_names))
    append_to_table(
        data_dir,
        "point_csv_lines",
        numbered(
            ({"csv_line": line} for line in _generate_csv_lines(rng, rows[::3])),
            "line_no",
        ),
    )
    append_to_table(data_dir, "gps_fixes", _generate_gps_fixes(rng))

    file_owners = [
        (name, rng.choice([1, 1, 1, 1, 1, 1, 2, 3, 4, 99]))
        for name in sorted({row["file_name"] for row in rows})
    ]
    file_owners += [(file_names[0], None), (file_names[1], 5), ("unknown.gpx", 1)]
    uploads = numbered(
        (
            {"file_name": name, "athlete_id": athlete_id, "uploaded_at": at(0)}
            for name, athlete_id in file_owners
        ),
        "upload_id",
    )
    append_to_table(data_dir, "activity_uploads", uploads + uploads[:5])
    append_to_table(
        data_dir,
        "athletes",
        numbered(
            ({"group_id": group_id} for group_id in (1, 1, 1, None, 2, 3)), "athlete_id"
        ),
    )
    selections = [
        {},
        {"activity_types": []},
        {"activity_types": ["Run", None, "Run", "Ride", "*"], "route_limit": 2},
        {"min_km": 9, "max_km": 1},
        {"min_km": math.nan, "max_hours": math.nan, "route_limit": 2**31 - 1},
        {"min_dplus_m": 0, "max_dplus_m": 0, "route_limit": 0},
        {"min_hours": 0, "max_hours": 0, "route_limit": -1},
    ]
    append_to_table(data_dir, "saved_selections", numbered(selections, "selection_id"))


def _generate_recording(
    rng: random.Random, file_name: str, n_points: int, activity_type: str | None = None
) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, None, math.nan, math.inf, -math.inf])
            if rng.random() < 0.04
            else value
        )

    activity_type = activity_type or rng.choice(_LABELS)
    lat, lon = rng.choice(_ORIGINS)
    seconds = rng.choice(_START_DAYS) * _SECONDS_PER_DAY
    altitude = 100.0
    distance = 0.0
    rows = []
    for point_idx in range(n_points):
        position = (
            rng.choice([(0.0, 0.0), (214.7, lon)])
            if rng.random() < 0.02
            else (lat, (lon + 180) % 360 - 180)
        )
        row = {
            "file_name": file_name,
            "activity_type": (
                activity_type if rng.random() < 0.97 else rng.choice(_LABELS)
            ),
            "lat": maybe_corrupt(position[0]),
            "lon": maybe_corrupt(position[1]),
            "altitude_m": (
                None
                if 44 < point_idx < 56
                else maybe_corrupt(round(altitude, 1) + 300 * (rng.random() < 0.02))
            ),
            "distance_m": maybe_corrupt(round(distance, 2)),
            "dplus_m_cum": maybe_corrupt(0.0),
            "speed_kmh": maybe_corrupt(round(rng.uniform(0, 40), 2)),
            "time": None if rng.random() < 0.05 else at(seconds),
        }
        rows += [row, row] if rng.random() < 0.03 else [row]
        lat = lat + rng.uniform(-2e-4, 9e-4)
        lon = lon + rng.uniform(-6e-4, 12e-4)
        seconds += rng.choice([30, 30, 30, 20.000001, 0, -45, 60, 120, 121, 300, 301])
        altitude += rng.choice([0, 0.4, 0.8, 2, 5]) * (1 if point_idx % 40 < 25 else -1)
        distance = (
            0.0
            if rng.random() < 0.005
            else distance + rng.choice([0, 0, 5, 15, 125, 133.33, 150, 200, 200.01])
        )
    return rows


def _generate_revisions(rng: random.Random, file_names: list[str]) -> list[dict]:
    histories = {
        file_names[0]: ["export"],
        file_names[1]: ["export", "withdrawal"],
        file_names[2]: ["withdrawal", "export"],
        file_names[3]: ["export and withdrawal"],
        "activity.gpx": ["export", "export"],
        "new.gpx": ["export", "export", "export"],
        "gone again.gpx": ["export", "withdrawal"],
        "never seen.gpx": ["withdrawal"],
    }
    rows = []
    for file_name, history in histories.items():
        for revision_no, change_type in enumerate(history):
            if "export" in change_type:
                rows += [
                    {**row, "revision_no": revision_no, "removed": False}
                    for row in _generate_recording(rng, file_name, 40)
                ]
            if "withdrawal" in change_type:
                rows.append(
                    {
                        "file_name": file_name,
                        "revision_no": revision_no,
                        "removed": True,
                    }
                )
    return numbered(rng.sample(rows, len(rows)))


def _generate_csv_lines(rng: random.Random, rows: list[dict]) -> list[str | None]:
    edge_case_values = [
        "n/a",
        " 5 ",
        "1,5",
        "1e3",
        "1e999",
        "3m",
        " ",
        "2024-02-30 10:00:00",
        "2024-03-01T10:00:00.1234567-05:30",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    for row in rows:
        writer.writerow(
            [
                rng.choice(edge_case_values) if rng.random() < 0.02 else row[column]
                for column in POINT
            ]
        )
    malformed_lines = [
        None,
        "",
        " ",
        ",".join(POINT),
        "short.gpx,Run",
        ",Run",
        '"",Run',
        'a.gpx,"Run',
        'a"b.gpx',
        "a.gpx" + "," * 9,
    ]
    return buffer.getvalue().splitlines() + malformed_lines


def _generate_gps_fixes(rng: random.Random) -> list[dict]:
    readings = [
        "4.2",
        "0",
        "-1",
        "50",
        "49.9",
        "err",
        " 7e0 ",
        "1</velocity_smooth><velocity_smooth>2",
    ]
    segments = [("long.gpx", 0, 0, 300), ("long.gpx", 0, 2, 60), ("long.gpx", 1, 0, 30)]
    segments += [
        (f"{i}.gpx", 0, segment_idx, rng.choice([1, 20]))
        for i in range(6)
        for segment_idx in (0, 1)
    ]
    rows = []
    for path, track_idx, segment_idx, n_points in segments:
        for point_idx, point in enumerate(_generate_recording(rng, path, n_points)):
            extensions = f"<data><velocity_smooth>{rng.choice(readings)}</velocity_smooth></data>"
            rows.append(
                {
                    **point,
                    "source_path": path,
                    "trk_idx": track_idx,
                    "seg_idx": segment_idx,
                    "pt_idx": point_idx + 1000 * (point_idx > 200),
                    "lat": math.nan if point["lat"] is None else point["lat"],
                    "lon": math.nan if point["lon"] is None else point["lon"],
                    "ele": point["altitude_m"],
                    "extensions": rng.choice(
                        [None, extensions, extensions, extensions[:-3]]
                    ),
                    "received_at": (point["time"] or at(0))
                    + (at(rng.choice([-5, 2, 600, 601, 9e5])) - at(0)),
                }
            )
    rows += rng.choices(rows, k=40) + [rows[100]] * 200
    return rng.sample(rows, len(rows))
