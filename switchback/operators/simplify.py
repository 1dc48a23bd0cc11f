"""Douglas-Peucker route simplification.

The algorithm splits a span of points at the vertex farthest from its chord, then processes both halves
independently. Spans too large for one task are split with Spark aggregations; the rest are simplified in
vectorised NumPy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from switchback.functions.geo import METRES_PER_DEGREE, is_valid_position
from switchback.functions.sql import double, alias_columns
from switchback.operators.enrich import index_points, order_points
from switchback.operators.laps import SPAN_KEY, split_laps
from switchback.operators.ordering import RunningAggregate, get_max_task_rows
from switchback.scratch import materialize

TOLERANCE_M = 25
# A jump larger than this in either coordinate starts a new route piece.
PIECE_BREAK_DEGREES = 0.05

_PLANE_METRES_PER_DEGREE = round(METRES_PER_DEGREE, 2)
_REMEMBERED_HEADS = 32


def simplify_routes(points: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Simplify each route to within `tolerance_m`, dropping invalid positions and splitting at coordinate jumps."""
    activities = index_points(order_points(points))
    valid_points = (
        activities.to_frame()
        .filter(is_valid_position())
        .select("file_name", "point_idx", "lat", "lon")
    )
    routes = activities.regroup(valid_points, ["file_name"], ["point_idx"])
    delta_sql = (
        f"greatest(abs(lat - {routes.lag('lat')}), abs(lon - {routes.lag('lon')}))"
    )
    pieces = routes.derive(
        starts_piece=f"({delta_sql} > {double(PIECE_BREAK_DEGREES)}) IS NOT FALSE"
    ).accumulate(
        piece_no=RunningAggregate("sum", "INT(starts_piece)"),
        origin=RunningAggregate(
            "max", "IF(starts_piece, struct(point_idx, lat), NULL)"
        ),
    )
    scale = double(_PLANE_METRES_PER_DEGREE)
    vertices = pieces.to_frame().selectExpr(
        "file_name",
        "piece_no",
        "origin.point_idx AS span",
        f"struct(point_idx, lat, lon, {scale} * lon * cos(radians(origin.lat)) AS x, {scale} * lat AS y) AS vertex",
    )

    tolerance_mm = round(tolerance_m * 1000)
    max_points = get_max_task_rows(points.sparkSession)
    may_exceed_task_limit = activities.largest > max_points
    if may_exceed_task_limit:
        vertices = _split_long_spans(vertices, tolerance_mm, max_points)
    simplified = (
        vertices.groupBy(*SPAN_KEY)
        .agg(*alias_columns(vertices="sort_array(collect_list(vertex))"))
        .mapInArrow(
            partial(_simplify_spans, tolerance_mm=tolerance_mm),
            "file_name STRING, point_idx BIGINT, piece_no BIGINT, lat DOUBLE, lon DOUBLE",
        )
    )
    # Deduplicate split points, which appear in both halves of a long span.
    return simplified.distinct() if may_exceed_task_limit else simplified


def _split_long_spans(
    vertices: DataFrame, tolerance_mm: int, max_points: int
) -> DataFrame:
    """Run distributed Douglas-Peucker iterations until no span exceeds `max_points`.

    The `heads` column tracks the start positions of a span and of earlier spans with the same end point. A
    repeated start position means the route contains laps, which are then all split off in one pass.
    """
    short_span_dfs, previous_spans = [], None
    while True:
        vertices = materialize(vertices, "spans")
        spans = vertices.groupBy(*SPAN_KEY).agg(
            *alias_columns(n="count(*)", head="min(vertex)", tail="max(vertex)")
        )
        spans = spans.filter(f"n > {max_points}").selectExpr(
            *SPAN_KEY,
            "tail",
            "array(struct(head.x, head.y)) AS heads",
            "false AS does_laps",
        )
        if previous_spans is not None:
            spans = spans.join(
                previous_spans, ["file_name", "piece_no", "tail"], "left"
            ).selectExpr(
                *SPAN_KEY,
                "tail",
                f"slice(array_union(heads, coalesce(earlier, heads)), 1, {_REMEMBERED_HEADS}) AS heads",
                "(arrays_overlap(heads, earlier) AND span > earlier_span) IS TRUE AS does_laps",
            )
        spans = materialize(spans, "long-spans")
        n_long_spans, n_lap_spans = spans.selectExpr(
            "count(*)", "count_if(does_laps)"
        ).first()
        if not n_long_spans:
            return reduce(DataFrame.unionByName, short_span_dfs, vertices)
        short_span_dfs.append(vertices.join(spans, SPAN_KEY, "left_anti"))
        previous_spans = spans.selectExpr(
            "file_name", "piece_no", "tail", "heads AS earlier", "span AS earlier_span"
        )
        distances = vertices.join(spans, SPAN_KEY).selectExpr(
            "*", f"transform(heads, head -> {_chord_distance_mm_sql()}) AS mm"
        )
        vertices = _split_once(distances.filter("NOT does_laps"), tolerance_mm)
        if n_lap_spans:
            vertices = vertices.unionByName(
                split_laps(distances.filter("does_laps"), tolerance_mm)
            )


def _chord_distance_mm_sql() -> str:
    """Build SQL for the distance in millimetres from `vertex` to the segment between `head` and `tail`."""
    chord_x, chord_y, offset_x, offset_y = (
        f"({end}.{axis} - head.{axis})" for end in ("tail", "vertex") for axis in "xy"
    )
    fraction = f"try_divide({offset_x} * {chord_x} + {offset_y} * {chord_y}, {chord_x} * {chord_x} + {chord_y} * {chord_y})"
    clamped = f"greatest(least(coalesce({fraction}, 0), 1), 0)"
    return f"floor(1000 * hypot({offset_x} - {clamped} * {chord_x}, {offset_y} - {clamped} * {chord_y}) + 0.5)"


def _split_once(distances: DataFrame, tolerance_mm: int) -> DataFrame:
    """Split each span at its farthest vertex, or keep only its endpoints if that vertex is within tolerance."""
    farthest_sql = "max_by(vertex.point_idx, struct(mm[0], -vertex.point_idx))"
    pivots = distances.groupBy(*SPAN_KEY).agg(
        *alias_columns(pivot=f"IF(max(mm[0]) > {tolerance_mm}, {farthest_sql}, NULL)")
    )
    span_ids_sql = """CASE
        WHEN pivot IS NULL THEN IF(vertex.point_idx IN (span, tail.point_idx), array(span), array())
        WHEN vertex.point_idx < pivot THEN array(span)
        WHEN vertex.point_idx > pivot THEN array(pivot)
        ELSE array(span, pivot)
    END"""
    with_pivots = distances.join(materialize(pivots, "pivots"), SPAN_KEY)
    return with_pivots.selectExpr(
        "file_name", "piece_no", f"explode({span_ids_sql}) AS span", "vertex"
    )


def _simplify_spans(
    batches: Iterator[pa.RecordBatch], tolerance_mm: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch["vertices"]
        vertices = spans.flatten()
        x, y = (vertices.field(axis).to_numpy() for axis in "xy")
        keep_idx = np.flatnonzero(
            _douglas_peucker_mask(
                x + 1j * y, spans.value_lengths().to_numpy(), tolerance_mm
            )
        )
        parent_idx = spans.value_parent_indices().take(keep_idx)
        yield pa.record_batch(
            {
                "file_name": batch["file_name"].take(parent_idx),
                "point_idx": vertices.field("point_idx").take(keep_idx),
                "piece_no": batch["piece_no"].take(parent_idx),
                "lat": vertices.field("lat").take(keep_idx),
                "lon": vertices.field("lon").take(keep_idx),
            }
        )


def _douglas_peucker_mask(
    position: np.ndarray, span_lengths: np.ndarray, tolerance_mm: int
) -> np.ndarray:
    """Return a mask of the points to keep. `position` holds the concatenated spans as complex coordinates."""
    ends = np.cumsum(span_lengths) - 1
    starts = ends - span_lengths + 1
    keep_mask = np.zeros(len(position), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        n_interior = ends - starts - 1
        interior_starts = np.cumsum(n_interior) - n_interior
        span_idx = np.repeat(np.arange(len(starts)), n_interior)
        interior_idx = (
            np.arange(len(span_idx)) - interior_starts[span_idx] + starts[span_idx] + 1
        )

        chord = (position[ends] - position[starts])[span_idx]
        offset = position[interior_idx] - position[starts][span_idx]
        fraction = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        distance_mm = np.floor(1000 * np.abs(offset - fraction * chord) + 0.5)

        max_mm = np.maximum.reduceat(distance_mm, interior_starts)
        pivots = np.minimum.reduceat(
            np.where(distance_mm == max_mm[span_idx], interior_idx, len(position)),
            interior_starts,
        )
        to_split = max_mm > tolerance_mm
        keep_mask[pivots[to_split]] = True
        starts = np.concatenate([starts[to_split], pivots[to_split]])
        ends = np.concatenate([pivots[to_split], ends[to_split]])
    return keep_mask
