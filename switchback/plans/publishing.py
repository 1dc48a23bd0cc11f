"""Jobs that publish tables for the front end."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from switchback.operators import charts
from switchback.operators.coverage import heatmap_tiles
from switchback.operators.routes import (
    DEFAULT_MARKER_COUNT,
    route_points,
    start_markers,
)
from switchback.operators.selection import (
    DEFAULT_ROUTE_COUNT,
    DEFAULT_SELECTION,
    Selection,
    filter_activities,
)
from switchback.operators.sketches import (
    estimate_explored_cells,
    build_monthly_cell_sketches,
)
from switchback.plans.results import JobResult, report
from switchback.scratch import materialize, temporary_tables
from switchback.sources.tables import store_table

HEATMAP_TILES_TABLE = "heatmap_tiles"
CELL_SKETCHES_TABLE = "cell_sketches"


def publish_report(
    summary: DataFrame,
    points: DataFrame,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    n_markers: int = DEFAULT_MARKER_COUNT,
    n_routes: int = DEFAULT_ROUTE_COUNT,
) -> JobResult:
    """Overwrite the seven explorer tables and return their names and row counts.

    The selection is evaluated once, so all tables describe the same activities. If nothing matches, every
    table is empty. `points` holds the stored or enriched points that `summary` was built from.
    """
    with temporary_tables(summary.sparkSession):
        selected = materialize(filter_activities(summary, selection), "selected")
        n_selected = selected.count()
        views = {
            "activity_kpis": charts.activity_kpis(selected).filter("has_matches"),
            "activity_type_counts": charts.activity_type_counts(selected),
            "distance_histogram": charts.distance_histogram(selected),
            "gain_histogram": charts.gain_histogram(selected),
            "distance_vs_gain": charts.distance_vs_gain(selected),
            "start_markers": start_markers(selected, n_markers),
            "route_points": route_points(points, selected, n_routes),
        }
        stored_tables = _store_tables_concurrently(views, output_dir)
    row_counts = (
        df.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS n_rows",
            f"{n_selected}L AS n_selected",
        )
        for name, df in stored_tables.items()
    )
    return report(
        "publish_report", reduce(DataFrame.union, row_counts), n_selected=n_selected
    )


def publish_heatmap(points: DataFrame, output_dir: str) -> JobResult:
    """Overwrite the heatmap tiles, partitioned by zoom so a map reads only the level it displays."""
    path = f"{output_dir}/{HEATMAP_TILES_TABLE}"
    with temporary_tables(points.sparkSession):
        tiles = store_table(heatmap_tiles(points), path, partition_by=["zoom"])
    return report("publish_heatmap", tiles, path=path)


def publish_coverage(points: DataFrame, output_dir: str) -> JobResult:
    """Overwrite the monthly cell sketches and estimate coverage from the stored sketches alone."""
    path = f"{output_dir}/{CELL_SKETCHES_TABLE}"
    sketches = store_table(build_monthly_cell_sketches(points), path)
    return report("publish_coverage", estimate_explored_cells(sketches), path=path)


def _store_tables_concurrently(
    tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, since most are too small to saturate the cluster on their own."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(store_table),
                df,
                f"{output_dir}/{name}",
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
