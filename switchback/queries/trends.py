"""Queries that aggregate activity totals by day, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import trends
from switchback.operators.summary import summarise_points
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL, ENRICH_POINTS_SQL
from switchback.queries.fragments import TOTAL_AGGREGATES_SQL, paris_date_sql
from switchback.sources.tables import read_table


def totals_by_type_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by activity type and year, with subtotals and a grand total."""
    return trends.compute_totals_by_type_and_year(
        summarise_points(read_table(spark, data_dir, "track_points"))
    )


TOTALS_BY_TYPE_AND_YEAR_SQL = f"""
WITH dated AS (
    SELECT * RENAME (activity_type AS label), coalesce(strftime({paris_date_sql("start_time")}, '%Y'), 'none') AS started
    FROM ({ACTIVITY_SUMMARY_SQL}))
SELECT coalesce(label, '') AS activity_type, coalesce(started, 'all') AS year_label, {TOTAL_AGGREGATES_SQL},
    median(total_distance_km) AS median_km, max(total_distance_km) AS longest_km
FROM dated GROUP BY CUBE (label, started)"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and elevation gain by local date and activity type."""
    return trends.compute_daily_totals(read_table(spark, data_dir, "track_points"))


DAILY_TOTALS_SQL = f"""
SELECT date, activity_short, count(*) AS n_points, count(DISTINCT file_name) AS n_activities,
    coalesce(sum(distance_step_m), 0) / 1000 AS distance_km, sum(dplus_step_m) AS dplus_m
FROM ({ENRICH_POINTS_SQL}) WHERE date IS NOT NULL GROUP BY date, activity_short"""


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per activity type, with month-over-month and year-over-year comparisons."""
    return trends.compute_monthly_trends(
        summarise_points(read_table(spark, data_dir, "track_points"))
    )


MONTHLY_TRENDS_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', {paris_date_sql("start_time")})::DATE AS month_start
    FROM ({ACTIVITY_SUMMARY_SQL}) WHERE start_time IS NOT NULL),
calendar AS (
    SELECT activity_type,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY activity_type),
months AS (
    SELECT activity_type, month_start, {TOTAL_AGGREGATES_SQL}
    FROM calendar LEFT JOIN dated USING (activity_type, month_start) GROUP BY activity_type, month_start)
SELECT *, lag(total_km) OVER earlier AS prev_month_km, lag(total_km, 12) OVER earlier AS prev_year_km,
    sum(total_km) OVER earlier AS cumulative_km
FROM months WINDOW earlier AS (PARTITION BY activity_type ORDER BY month_start)"""
