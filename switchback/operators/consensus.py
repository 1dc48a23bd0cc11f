"""Compute a consensus polyline for each route cluster by averaging its recordings.

The most representative recording is used as the reference and resampled at fixed distance intervals. Each
sample point is projected onto every recording, and the projections are averaged. Aligning by position, rather
than by time or distance covered, makes direction, starting point, pace and pauses irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import (
    METRES_PER_DEGREE,
    haversine_distance,
    is_valid_position,
)
from switchback.functions.sql import double, alias_columns
from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    compute_step_metrics,
)
from switchback.operators.joins import join_within_radius
from switchback.operators.ordering import ROW_NUMBER, OrderedGroups, RunningAggregate
from switchback.scratch import materialize

MIN_RECORDINGS = 2
SAMPLE_SPACING_M = 100
# A recording farther than this from a sample point is treated as off-route at that point.
CORRIDOR_M = 60
# Longer steps are split into segments of at most this length. Those that also exceed JUMP_RATIO times most
# neighbouring steps are GPS jumps or recording gaps, and are dropped because they cannot be interpolated.
MAX_SEGMENT_M = 400
JUMP_RATIO = 4

# Snap sample points to a grid of about 20 m, so that repeated laps of a circuit share the same computation.
_SNAP_CELLS_PER_DEGREE = 5000
_STEP_WINDOW_RADIUS = 3


def consensus_routes(
    points: DataFrame,
    routes: DataFrame,
    min_recordings: int = MIN_RECORDINGS,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return the vertices of each route from `cluster_similar_routes` with at least `min_recordings` recordings.

    Each vertex has its mean position and altitude, its `distance_m` along the polyline, the `n_recordings` that
    pass it, and their root-mean-square `spread_m`. Detours that most recordings do not take are excluded. If no
    sample point is covered by a majority, the polyline uses those covered by the most recordings.
    """
    frequent_routes = materialize(
        routes.filter(f"route_size >= {min_recordings:d}"), "frequent-routes"
    )
    steps = compute_step_metrics(points, settings, look_back=_STEP_WINDOW_RADIUS)
    segments = materialize(_build_segments(steps, frequent_routes), "segments")
    reference = segments.join(
        _select_reference_recordings(frequent_routes), "file_name", "left_semi"
    )
    samples = materialize(
        _resample_reference(
            steps.regroup(reference, ["route_name"], ["time_order", "row_no", "part"])
        ),
        "marks",
    )

    sample_key = ["route_name", "lat", "lon"]
    averages = materialize(
        _average_nearest_positions(segments, samples.select(*sample_key).distinct()),
        "averages",
    )
    max_counts = materialize(
        averages.groupBy("route_name").agg(*alias_columns(most="max(n_recordings)")),
        "best-attested",
    )
    vertices = (
        samples.join(averages, sample_key)
        .join(max_counts, "route_name")
        .filter("n_recordings >= least(route_size / 2, most)")
    )

    line = steps.regroup(vertices, ["route_name"], ["mark_no"])
    line = line.derive(last_lat=line.lag("mean_lat"), last_lon=line.lag("mean_lon"))
    line = line.derive(
        step_m=haversine_distance("mean_lat", "mean_lon", "last_lat", "last_lon")
    )
    return (
        line.accumulate(
            vertex_no=ROW_NUMBER,
            distance_m=RunningAggregate("sum", "coalesce(step_m, 0)"),
        )
        .to_frame()
        .selectExpr(
            "route_name",
            "route_size",
            "vertex_no",
            "mean_lat AS lat",
            "mean_lon AS lon",
            "altitude_m",
            "distance_m",
            "n_recordings",
            "spread_m",
        )
    )


def _wrap_longitude_sql(degrees: str) -> str:
    """Return SQL that wraps a longitude or longitude difference to the range [-180, 180)."""
    return f"(pmod({degrees} + 180, 360) - 180)"


def _build_segments(steps: OrderedGroups, routes: DataFrame) -> DataFrame:
    """Build line segments between consecutive valid points, with their midpoint, extent and altitudes."""
    endpoints = steps.derive(from_lat=steps.lag("lat"), from_lon=steps.lag("lon"))
    has_valid_endpoints = is_valid_position() & is_valid_position(
        "from_lat", "from_lon"
    )
    lengths = endpoints.derive(
        step_m=F.when(
            has_valid_endpoints,
            haversine_distance("lat", "lon", "from_lat", "from_lon"),
        )
    )
    window_steps_sql = ", ".join(
        steps.lag("step_m", offset)
        for offset in range(-_STEP_WINDOW_RADIUS, _STEP_WINDOW_RADIUS + 1)
    )
    return (
        lengths.derive(
            around=f"filter(array({window_steps_sql}), other_m -> other_m > 0)"
        )
        .attach(routes)
        .to_frame()
        .selectExpr(
            "*",
            f"size(filter(around, other_m -> {JUMP_RATIO} * other_m >= step_m)) AS n_alike",
        )
        .filter(
            f"step_m > 0 AND (step_m <= {MAX_SEGMENT_M} OR 2 * n_alike > size(around))"
        )
        .selectExpr("*", f"ceil(step_m / {MAX_SEGMENT_M}) AS n_parts")
        .selectExpr("*", "explode(sequence(1, n_parts)) AS part")
        .selectExpr(
            "route_name",
            "route_size",
            "file_name",
            "time_order",
            "row_no",
            "part",
            "step_m / n_parts AS length_m",
            "(lat - from_lat) / n_parts AS lat_change",
            f"{_wrap_longitude_sql('lon - from_lon')} / n_parts AS lon_change",
            "from_lat + (part - 0.5D) * lat_change AS lat",
            f"{_wrap_longitude_sql('from_lon + (part - 0.5D) * lon_change')} AS lon",
            "altitude_change_m / n_parts AS altitude_change_m",
            "altitude_smooth_m - (1 - (part - 0.5D) / n_parts) * altitude_change_m AS altitude_m",
        )
    )


def _select_reference_recordings(routes: DataFrame) -> DataFrame:
    """Select each route's recording with the footprint size closest to the mean, to avoid truncations and detours."""
    sizes = routes.groupBy("route_name", "n_cells").agg(
        *alias_columns(file_name="min(file_name)", n="count(*)")
    )
    # The window runs over one row per distinct size.
    mean_size = "sum(n * n_cells) OVER (PARTITION BY route_name) / sum(n) OVER (PARTITION BY route_name)"
    deviations = sizes.selectExpr("*", f"abs(n_cells - {mean_size}) AS off")
    return deviations.groupBy("route_name").agg(
        *alias_columns(file_name="min(struct(off, file_name)).file_name")
    )


def _resample_reference(reference: OrderedGroups) -> DataFrame:
    """Return sample points at fixed distance intervals along the reference recording's segments."""
    segments = reference.accumulate(
        end_m=RunningAggregate("sum", "length_m")
    ).to_frame()
    sample_indices_sql = f"sequence(floor((end_m - length_m) / {SAMPLE_SPACING_M}), floor(end_m / {SAMPLE_SPACING_M}))"
    samples = segments.selectExpr("*", f"explode({sample_indices_sql}) AS mark_no")
    samples = samples.selectExpr(
        "*", f"(mark_no * {SAMPLE_SPACING_M} - end_m) / length_m + 0.5 AS along"
    )
    return samples.filter("along >= -0.5 AND along < 0.5").selectExpr(
        "route_name",
        "route_size",
        "mark_no",
        *(
            f"rint(({axis} + along * {axis}_change) * {_SNAP_CELLS_PER_DEGREE}) / {_SNAP_CELLS_PER_DEGREE} AS {axis}"
            for axis in ("lat", "lon")
        ),
    )


def _average_nearest_positions(segments: DataFrame, samples: DataFrame) -> DataFrame:
    """For each sample point, average the nearest position on each of the route's recordings."""
    candidates = join_within_radius(
        segments,
        samples,
        CORRIDOR_M + MAX_SEGMENT_M / 2,
        ["route_name"],
        right_is_sparse=True,
    )
    # Local coordinates in metres east and north of the sample point. `along` runs from -0.5 to 0.5 over a segment.
    north_scale = double(METRES_PER_DEGREE)
    east_scale = f"({north_scale} * cos(radians(other_lat)))"
    projections = candidates.selectExpr(
        "*",
        f"{_wrap_longitude_sql('lon - other_lon')} * {east_scale} AS middle_x",
        f"(lat - other_lat) * {north_scale} AS middle_y",
        f"lon_change * {east_scale} AS run_x",
        f"lat_change * {north_scale} AS run_y",
        """greatest(least(-try_divide(middle_x * run_x + middle_y * run_y, run_x * run_x + run_y * run_y), 0.5), -0.5)
           AS along""",
        "middle_x + along * run_x AS x",
        "middle_y + along * run_y AS y",
    )
    sample_key = ["route_name", "other_lat", "other_lon"]
    nearest_per_recording = (
        projections.filter(f"hypot(x, y) <= {CORRIDOR_M}")
        .groupBy(*sample_key, "file_name")
        .agg(
            *alias_columns(
                offer="min(struct(hypot(x, y), x, y, altitude_m + along * altitude_change_m AS altitude_m))"
            )
        )
    )
    averages = nearest_per_recording.groupBy(*sample_key).agg(
        *alias_columns(
            mean_lat=f"other_lat + avg(offer.y) / {north_scale}",
            mean_lon=_wrap_longitude_sql(f"other_lon + avg(offer.x) / {east_scale}"),
            altitude_m="avg(offer.altitude_m)",
            n_recordings="count(*)",
            spread_m="sqrt(var_pop(offer.x) + var_pop(offer.y))",
        )
    )
    return averages.withColumnsRenamed({"other_lat": "lat", "other_lon": "lon"})
