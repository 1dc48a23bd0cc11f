"""Salted equi-joins and spatial radius joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.geo import to_ecef, haversine_distance
from switchback.functions.sql import double, alias_columns
from switchback.operators.ordering import get_block_rows
from switchback.scratch import materialize

_SALTS_PER_BLOCK = 50
# With cubes this many radii wide, a position's search area overlaps about three of them.
_CUBE_SIDE_IN_RADII = 4
_CUBE_COLUMNS = [f"_cube_{axis}" for axis in "xyz"]


def add_other_prefix(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except `keys` with `other_`, for use as the right side of a join."""
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join, salting keys that may be skewed on both sides.

    Adaptive query execution detects skew by size in bytes, so it misses small partitions with a large fan-out.
    The right rows of a skewed key are hashed across salt values, and its left rows are replicated for each salt.
    """
    keys = list(keys)
    rows_per_salt = max(get_block_rows(left.sparkSession) // _SALTS_PER_BLOCK, 2)
    salt_counts = right.groupBy(*keys).agg(
        *alias_columns(_n_lanes=f"ceil(count(*) / {rows_per_salt})")
    )
    skewed_keys = materialize(salt_counts.filter("_n_lanes > 1"), "crowded-keys")
    if skewed_keys.isEmpty():
        return left.join(right, keys)
    replicated_left = left.join(skewed_keys, keys, "left").selectExpr(
        *left.columns, "explode(sequence(0L, coalesce(_n_lanes, 1) - 1)) AS _lane"
    )
    salted_right = right.join(skewed_keys, keys, "left").selectExpr(
        *right.columns,
        f"pmod(xxhash64({', '.join(right.columns)}), coalesce(_n_lanes, 1)) AS _lane",
    )
    return replicated_left.join(salted_right, [*keys, "_lane"]).drop("_lane")


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    *,
    right_is_sparse: bool = False,
) -> DataFrame:
    """Join each left row to the right rows that have the same `keys` and a `lat`, `lon` within `radius_m`.

    Right columns get the prefix `other_`. Positions are bucketed into ECEF cubes, so the antimeridian needs no
    special handling. Set `right_is_sparse` to skip the skew detection pass if no small area has many right rows.
    """
    join_keys = [*keys, *_CUBE_COLUMNS]
    join_fn = DataFrame.join if right_is_sparse else salted_join
    candidates = join_fn(
        _explode_neighbour_cubes(left, radius_m),
        add_other_prefix(_assign_cube(right, radius_m), join_keys),
        join_keys,
    )
    return _filter_within_radius(candidates, radius_m)


def self_join_within_radius(
    df: DataFrame, radius_m: float, id_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Self-join as in `join_within_radius`, returning each unordered pair once.

    `id_column` distinguishes rows with equal keys. Each row probes only its own cube and those that sort after
    it, which halves the number of cross-cube pairs.
    """
    join_keys = [*keys, *_CUBE_COLUMNS]
    forward_probes = _explode_neighbour_cubes(df, radius_m).filter(
        "_offset >= array(0L, 0L, 0L)"
    )
    candidates = salted_join(
        forward_probes,
        add_other_prefix(_assign_cube(df, radius_m), join_keys),
        join_keys,
    )
    return _filter_within_radius(
        candidates.filter(
            f"_offset > array(0L, 0L, 0L) OR {id_column} <= other_{id_column}"
        ),
        radius_m,
    )


def _cube_index_sql(coordinate: str, radius_m: float) -> str:
    return f"floor(({coordinate}) / {double(_CUBE_SIDE_IN_RADII * radius_m)})"


def _assign_cube(df: DataFrame, radius_m: float) -> DataFrame:
    cube_exprs = (
        f"{_cube_index_sql(axis, radius_m)} AS _cube_{axis}" for axis in "xyz"
    )
    return df.select("*", *to_ecef()).selectExpr(*df.columns, *cube_exprs)


def _explode_neighbour_cubes(df: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each row for every cube its search area overlaps, with that cube's `_offset` from the row's own."""
    radius = double(radius_m)
    index_bounds = {
        axis: ", ".join(
            _cube_index_sql(f"{axis} {sign} {radius}", radius_m) for sign in "-+"
        )
        for axis in "xyz"
    }
    offset = ", ".join(
        f"_cube_{axis} - {_cube_index_sql(axis, radius_m)}" for axis in "xyz"
    )
    return (
        df.select("*", *to_ecef())
        .selectExpr(
            "*",
            *(
                f"explode(sequence({index_bounds[axis]})) AS _cube_{axis}"
                for axis in "xyz"
            ),
        )
        .selectExpr(*df.columns, *_CUBE_COLUMNS, f"array({offset}) AS _offset")
    )


def _filter_within_radius(candidates: DataFrame, radius_m: float) -> DataFrame:
    is_within_radius = haversine_distance(
        "lat", "lon", "other_lat", "other_lon"
    ) <= F.lit(float(radius_m))
    return candidates.drop(*_CUBE_COLUMNS, "_offset").filter(is_within_radius)
