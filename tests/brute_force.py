"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime, timezone
from itertools import combinations
from statistics import mean, median
from xml.etree import ElementTree
from xml.parsers import expat

EARTH_RADIUS_M = 6378137


def group_rows(rows: Iterable[dict], *keys: str) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def parse_finite_float(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_utc_timestamp(text: str | None) -> datetime | None:
    text = re.sub(r"\+\d\d:\d\dZ$", "Z", (text or "").strip())
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)?", text
    )
    if not match:
        return None
    date_time, fraction, utc_offset = match.groups("")
    try:
        parsed = datetime.fromisoformat(
            f"{date_time}.{fraction[:6]:0<6}{utc_offset.strip('Z') or '+00:00'}"
        )
    except ValueError:
        return None
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def parse_xml(text: str | None) -> ElementTree.Element | None:
    """Return the root element without expanding namespaces, or None if the XML is malformed."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None
    return builder.close()


def sensor_kmh(extensions: ElementTree.Element | None) -> float | None:
    candidates = [] if extensions is None else extensions.findall("*/*")
    readings = [
        parse_finite_float(element.text)
        for element in candidates
        if "velocity_smooth" in element.tag
    ]
    last_reading = next(
        (reading for reading in reversed(readings) if reading is not None), None
    )
    return (
        last_reading
        if last_reading is None or last_reading >= 50
        else last_reading * 3.6
    )


def compute_sensor_agreement(speeds: list[dict]) -> list[dict]:
    recordings = []
    for path, fixes in group_rows(speeds, "source_path").items():
        readings = [
            (fix["sensor_kmh"], fix["derived_kmh"] or 0)
            for fix in fixes
            if fix["sensor_kmh"] is not None
        ]
        pairs = [pair for pair in readings if min(pair) > 0]
        recordings.append(
            {
                "source_path": path,
                "n_fixes": len(fixes),
                "n_readings": len(readings),
                "n_compared": len(pairs),
                "mean_sensor_kmh": (
                    mean(sensor for sensor, _ in pairs) if pairs else None
                ),
                "mean_derived_kmh": (
                    mean(derived for _, derived in pairs) if pairs else None
                ),
                "mean_abs_diff_kmh": (
                    mean(abs(sensor - derived) for sensor, derived in pairs)
                    if pairs
                    else None
                ),
                "median_ratio": (
                    median(sensor / derived for sensor, derived in pairs)
                    if pairs
                    else None
                ),
            }
        )
    return [recording for recording in recordings if recording["n_readings"]]


def scan_document(path: str, text: str | None) -> tuple[dict, list[dict]]:
    """Return the document's scan summary row and its parsed fixes."""
    root = parse_xml(text)
    metadata = {
        "source_path": path,
        "file_name": path.split("/")[-1],
        "size_bytes": None if text is None else len(text.encode()),
    }
    null_counts = dict.fromkeys(("n_tracks", "n_segments", "n_points"))
    if not path.lower().endswith(".gpx") or any(
        part.startswith(".") for part in path.split("/")
    ):
        return {**metadata, "status": "skipped", **null_counts}, []
    if (
        root is None
        or root.tag != "gpx"
        or not all(map(_is_parseable, root.findall("trk/trkseg/trkpt")))
    ):
        return {**metadata, "status": "bad", **null_counts}, []
    fixes = [
        {
            "source_path": path,
            "trk_idx": trk_idx,
            "seg_idx": seg_idx,
            "pt_idx": pt_idx,
            "activity_type": track.findtext("type") or None,
            "lat": parse_finite_float(point.get("lat")),
            "lon": parse_finite_float(point.get("lon")),
            "ele": parse_finite_float(point.findtext("ele")),
            "time": parse_utc_timestamp(point.findtext("time")),
            "time_text": (point.findtext("time") or "").strip(),
            "sensor_kmh": sensor_kmh(point.find("extensions")),
        }
        for trk_idx, track in enumerate(root.findall("trk"))
        for seg_idx, segment in enumerate(track.findall("trkseg"))
        for pt_idx, point in enumerate(segment.findall("trkpt"))
    ]
    counts = {
        "n_tracks": len(root.findall("trk")),
        "n_segments": len(root.findall("trk/trkseg")),
        "n_points": len(fixes),
    }
    return {**metadata, "status": "ok" if fixes else "empty", **counts}, fixes


def _is_parseable(point: ElementTree.Element) -> bool:
    texts = [
        point.get("lat"),
        point.get("lon"),
        (point.findtext("ele") or "").strip() or "0",
    ]
    return all(parse_finite_float(text) is not None for text in texts)


def extract_gpx_members(zip_bytes: bytes | None) -> list[dict] | None:
    """Return the GPX members in archive order, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        gpx_entries = [
            info
            for info in archive.infolist()
            if re.search(r"(^|/)[^./][^/]*\.gpx$", info.filename, re.I)
        ]
        return [
            {
                "file_name": info.filename.split("/")[-1],
                "member_path": info.filename,
                "size_bytes": info.file_size,
                "sha256": hashlib.sha256(archive.read(info)).hexdigest(),
                "content": archive.read(info),
            }
            for info in gpx_entries
        ]
    except zipfile.BadZipFile:
        return None


def build_gpx_store(archives: list[dict]) -> list[dict]:
    """Return the latest member for each file name, with its archive's columns and the version count."""
    sorted_archives = sorted(
        archives, key=lambda archive: (archive["uploaded_at"], archive["archive_id"])
    )
    members = [
        {**archive, **member}
        for archive in sorted_archives
        for member in extract_gpx_members(archive["zip_bytes"]) or []
    ]
    return [
        {**versions[-1], "n_versions": len(versions)}
        for versions in group_rows(members, "file_name").values()
    ]


def audit_archives(archives: list[dict]) -> list[dict]:
    source_archive_ids = [file["archive_id"] for file in build_gpx_store(archives)]
    columns = (
        "archive_id",
        "status",
        "n_members",
        "n_gpx",
        "gpx_bytes",
        "n_kept",
        "n_replaced",
    )

    def compute_stats(archive_id: int, zip_bytes: bytes | None) -> tuple:
        members = extract_gpx_members(zip_bytes)
        if members is None:
            return archive_id, "damaged", None, None, None, None, None
        n_files = sum(
            not info.is_dir()
            for info in zipfile.ZipFile(io.BytesIO(zip_bytes)).infolist()
        )
        n_bytes = sum(member["size_bytes"] for member in members)
        n_kept = source_archive_ids.count(archive_id)
        return (
            archive_id,
            "ok" if members else "no_gpx",
            n_files,
            len(members),
            n_bytes,
            n_kept,
            len(members) - n_kept,
        )

    return [
        dict(zip(columns, compute_stats(archive["archive_id"], archive["zip_bytes"])))
        for archive in archives
    ]


def is_usable(lat: float | None, lon: float | None) -> bool:
    return (
        lat is not None
        and lon is not None
        and abs(lat) <= 85
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def filter_valid_points(points: Iterable[dict]) -> list[dict]:
    """Return the points with valid coordinates, adding each point's grid `cell`."""
    return [
        {
            **point,
            "cell": (math.floor(point["lat"] * 200), math.floor(point["lon"] * 200)),
        }
        for point in points
        if is_usable(point["lat"], point["lon"])
    ]


def haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    term = (
        math.sin((lat - other_lat) / 2) ** 2
        + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(term))


def components(
    nodes: Iterable, get_neighbours: Callable[[Hashable], Iterable]
) -> list[set]:
    unvisited, connected_components = set(nodes), []
    while unvisited:
        frontier = [unvisited.pop()]
        connected_components.append(set(frontier))
        while frontier:
            new_neighbours = unvisited.intersection(get_neighbours(frontier.pop()))
            unvisited -= new_neighbours
            connected_components[-1] |= new_neighbours
            frontier += new_neighbours
    return connected_components


def find_explored_regions(points: list[dict]) -> list[dict]:
    points_by_cell = group_rows(filter_valid_points(points), "cell")
    regions = components(
        points_by_cell,
        lambda cell: [
            (cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)
        ],
    )
    return [
        {
            "anchor_lat": min(cells)[0],
            "anchor_lon": min(cells)[1],
            "n_cells": len(cells),
            "n_points": sum(len(points_by_cell[cell]) for cell in cells),
            "n_activities": len(
                {point["file_name"] for cell in cells for point in points_by_cell[cell]}
            ),
            "max_cell_lat": max(lat for lat, _ in cells),
            "min_cell_lon": min(lon for _, lon in cells),
            "max_cell_lon": max(lon for _, lon in cells),
        }
        for cells in regions
    ]


def start_places(summary: list[dict]) -> list[dict]:
    starts = {row["file_name"]: (row["lat_start"], row["lon_start"]) for row in summary}
    starts = {name: start for name, start in starts.items() if is_usable(*start)}
    neighbours = {
        name: {
            other for other in starts if haversine(starts[name], starts[other]) <= 150
        }
        for name in starts
    }
    core_points = {name for name in starts if len(neighbours[name]) >= 4}
    core_labels = {
        name: min(cluster)
        for cluster in components(core_points, neighbours.get)
        for name in cluster
    }
    labels = {
        name: min(
            (core_labels[core] for core in neighbours[name] & core_points), default=None
        )
        for name in starts
    }
    return [
        {
            "file_name": name,
            "start_kind": (
                "core" if name in core_points else "border" if labels[name] else "noise"
            ),
            "place_name": labels[name],
            "place_size": labels[name] and list(labels.values()).count(labels[name]),
        }
        for name in starts
    ]


def compute_footprints(points: list[dict]) -> dict[str, set]:
    footprints = {
        name: {point["cell"] for point in rows}
        for name, rows in group_rows(filter_valid_points(points), "file_name").items()
    }
    return {
        name: footprint for name, footprint in footprints.items() if len(footprint) >= 5
    }


def compute_similarities(points: list[dict]) -> dict[str, dict[str, float]]:
    footprints = compute_footprints(points)
    similarities = {name: {} for name in footprints}
    for a, b in combinations(footprints, 2):
        similarities[a][b] = similarities[b][a] = len(
            footprints[a] & footprints[b]
        ) / len(footprints[a] | footprints[b])
    return similarities


def find_habitual_routes(points: list[dict]) -> list[dict]:
    footprints = compute_footprints(points)
    similarities = compute_similarities(points)
    routes = components(
        footprints,
        lambda name: [
            other
            for other, similarity in similarities[name].items()
            if similarity >= 0.7
        ],
    )
    return [
        {
            "file_name": name,
            "n_cells": len(footprints[name]),
            "route_name": min(route),
            "route_size": len(route),
        }
        for route in routes
        for name in route
    ]


def simplified_routes(enriched_points: list[dict]) -> list[dict]:
    simplified_points = []
    for name, route in group_rows(
        filter_valid_points(enriched_points), "file_name"
    ).items():
        pieces = []
        for point in sorted(route, key=lambda point: point["point_idx"]):
            if not pieces or any(
                abs(point[axis] - pieces[-1][-1][axis]) > 0.05
                for axis in ("lat", "lon")
            ):
                pieces.append([])
            pieces[-1].append(point)
        for piece_no, piece in enumerate(pieces, start=1):
            lon_scale = math.cos(math.radians(piece[0]["lat"]))
            projected = [
                (111319.49 * point["lon"] * lon_scale, 111319.49 * point["lat"])
                for point in piece
            ]
            for point in (
                piece[i]
                for i in {
                    0,
                    len(piece) - 1,
                    *_find_split_indices(projected, 0, len(piece) - 1),
                }
            ):
                position = {"lat": point["lat"], "lon": point["lon"]}
                simplified_points.append(
                    {
                        "file_name": name,
                        "point_idx": point["point_idx"],
                        "piece_no": piece_no,
                        **position,
                    }
                )
    return simplified_points


def _find_split_indices(
    projected: list[tuple[float, float]], first: int, last: int
) -> list[int]:
    (ax, ay), (bx, by) = projected[first], projected[last]

    def distance_to_segment_mm(i: int) -> int:
        (x, y), length_squared = projected[i], (bx - ax) ** 2 + (by - ay) ** 2
        fraction = (
            min(
                max(((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length_squared, 0),
                1,
            )
            if length_squared
            else 0
        )
        return round(
            1000
            * math.hypot(x - ax - fraction * (bx - ax), y - ay - fraction * (by - ay))
        )

    split_idx = max(range(first + 1, last), key=distance_to_segment_mm, default=None)
    if split_idx is None or distance_to_segment_mm(split_idx) <= 25_000:
        return []
    return [
        *_find_split_indices(projected, first, split_idx),
        split_idx,
        *_find_split_indices(projected, split_idx, last),
    ]
