"""Jobs that write the two base tables for all reports: the enriched points and the activity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators.enrich import (
    DEFAULT_ENRICHMENT,
    EnrichmentSettings,
    enrich_points,
)
from switchback.operators.summary import summarise_enriched_points
from switchback.plans.ingest import import_point_csv, load_point_csv
from switchback.plans.results import JobResult, report
from switchback.schemas import POINT, SUMMARY
from switchback.scratch import temporary_tables
from switchback.sources.point_csv import TableFormat, read_enriched, write_enriched
from switchback.sources.tables import read_parquet, store_table

ENRICHED_TABLE_BY_FORMAT = {"parquet": "enriched", "csv": "enriched_csv"}
ACTIVITY_SUMMARY_TABLE = "summary"


def store_enriched(
    points: DataFrame,
    output_dir: str,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    table_format: TableFormat = "parquet",
) -> JobResult:
    """Enrich stored points, overwrite the enriched table and read it back."""
    spark = points.sparkSession
    path = f"{output_dir}/{ENRICHED_TABLE_BY_FORMAT[table_format]}"
    with temporary_tables(spark):
        write_enriched(enrich_points(points, settings), path, table_format)
    # Multiline CSV is not splittable, but each task wrote its own file, so no read parallelism is lost.
    return report(
        "store_enriched",
        read_enriched(spark, path, table_format, multiline=True),
        path=path,
    )


def enrich_point_csv(
    lines: DataFrame,
    output_dir: str,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    table_format: TableFormat = "csv",
) -> JobResult:
    """Build the enriched table from point CSV lines, breaking timestamp ties by line order."""
    load_result = load_point_csv(lines, output_dir)
    enrich_result = store_enriched(
        load_result.table.withColumnRenamed("line_no", "row_no"),
        output_dir,
        settings,
        table_format,
    )
    return JobResult(
        enrich_result.table, {**load_result.metrics, **enrich_result.metrics}
    )


def enrich_point_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    table_format: TableFormat = "csv",
) -> JobResult:
    """Import point CSV files, mapping columns by header, and build the enriched table."""
    load_result = import_point_csv(spark, path, output_dir)
    # Row numbers can repeat across files, so line order is the final tiebreaker.
    points = load_result.table.selectExpr("struct(row_no, line_no) AS row_no", *POINT)
    enrich_result = store_enriched(points, output_dir, settings, table_format)
    return JobResult(
        enrich_result.table, {**load_result.metrics, **enrich_result.metrics}
    )


def store_summary(enriched: DataFrame, output_dir: str) -> JobResult:
    """Summarise enriched points and overwrite the summary table."""
    path = f"{output_dir}/{ACTIVITY_SUMMARY_TABLE}"
    return report(
        "store_summary",
        store_table(summarise_enriched_points(enriched), path),
        path=path,
    )


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary table that `store_summary` wrote to `output_dir`."""
    return read_parquet(
        spark, f"{output_dir}/{ACTIVITY_SUMMARY_TABLE}", SUMMARY, "the activity summary"
    )
