"""Queries that compare athletes and track their progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchback.operators import athletes
from switchback.operators.summary import summarise_points_without_gain, summarise_points
from switchback.queries.enrichment import ACTIVITY_SUMMARY_SQL
from switchback.queries.fragments import (
    CELL_COLUMNS_SQL,
    FILE_OWNERS_SQL,
    STORED_POINTS_SQL,
    TOTAL_AGGREGATES_SQL,
    USABLE_POSITION_SQL,
    paris_date_sql,
)
from switchback.sources.tables import read_tables

_ATHLETE_ACTIVITIES_SQL = f"SELECT *, {paris_date_sql('start_time')} AS day FROM ({ACTIVITY_SUMMARY_SQL}) JOIN ({FILE_OWNERS_SQL}) USING (file_name)"


def athlete_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's totals and share of their group's (family or club) distance."""
    points, uploads, athletes_df = read_tables(
        spark, data_dir, "track_points", "activity_uploads", "athletes"
    )
    return athletes.athlete_comparison(summarise_points(points), uploads, athletes_df)


ATHLETE_COMPARISON_SQL = f"""
WITH owned AS (SELECT *, count(*) OVER (PARTITION BY athlete_id, activity_type) AS n_of_type FROM ({_ATHLETE_ACTIVITIES_SQL})),
totals AS (
    SELECT athlete_id, group_id, {TOTAL_AGGREGATES_SQL}, max(total_distance_km) AS longest_km,
        first(activity_type ORDER BY n_of_type DESC, activity_type) AS main_type
    FROM athletes LEFT JOIN owned USING (athlete_id) GROUP BY athlete_id, group_id)
SELECT *,
    CASE WHEN group_id IS NOT NULL
         THEN total_km / nullif(sum(total_km) OVER (PARTITION BY group_id), 0) END AS group_share
FROM totals"""


def group_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three athletes in each group by monthly distance, including ties."""
    points, uploads, athletes_df = read_tables(
        spark, data_dir, "track_points", "activity_uploads", "athletes"
    )
    return athletes.group_leaderboard(summarise_points(points), uploads, athletes_df)


GROUP_LEADERBOARD_SQL = f"""
WITH months AS (
    SELECT group_id, date_trunc('month', day)::DATE AS month_start, athlete_id, {TOTAL_AGGREGATES_SQL}
    FROM ({_ATHLETE_ACTIVITIES_SQL}) JOIN athletes USING (athlete_id) WHERE group_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT group_id, month_start, athlete_id,
    (rank() OVER (PARTITION BY group_id, month_start ORDER BY round(total_km, 6) DESC))::INT AS rank_no,
    n_activities, total_km, total_dplus_m
FROM months QUALIFY rank_no <= 3"""


def athlete_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity with the athlete's year-to-date and rolling 28-day distance and a personal record flag."""
    points, uploads = read_tables(spark, data_dir, "track_points", "activity_uploads")
    return athletes.athlete_progress(summarise_points_without_gain(points), uploads)


ATHLETE_PROGRESS_SQL = f"""
WITH outings AS (SELECT * FROM ({_ATHLETE_ACTIVITIES_SQL}) WHERE day IS NOT NULL AND total_distance_km IS NOT NULL)
SELECT a.file_name, a.athlete_id, count(*) AS seq_no, a.start_time, a.activity_type, a.total_distance_km,
    sum(b.total_distance_km) FILTER (year(b.day) = year(a.day)) AS year_to_date_km,
    sum(b.total_distance_km) FILTER (b.start_time > a.start_time - INTERVAL 672 HOURS) AS last_28_days_km,
    count(*) FILTER (b.activity_type = a.activity_type AND b.total_distance_km >= a.total_distance_km) = 1 AS is_record
FROM outings a
JOIN outings b ON a.athlete_id = b.athlete_id AND (b.start_time, b.file_name) <= (a.start_time, a.file_name)
GROUP BY ALL"""


def weekly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's streaks of consecutive active weeks."""
    points, uploads = read_tables(spark, data_dir, "track_points", "activity_uploads")
    return athletes.weekly_streaks(summarise_points_without_gain(points), uploads)


WEEKLY_STREAKS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('week', day)::DATE AS monday FROM ({_ATHLETE_ACTIVITIES_SQL}) WHERE day IS NOT NULL),
numbered AS (
    SELECT *, monday - 7 * (dense_rank() OVER (PARTITION BY athlete_id ORDER BY monday))::INT AS run FROM dated),
streaks AS (
    SELECT athlete_id, min(monday) AS first_week, max(monday) AS last_week, count(DISTINCT monday)::INT AS n_weeks,
        count(*) AS n_activities, coalesce(sum(total_distance_km), 0) AS total_km
    FROM numbered GROUP BY athlete_id, run)
SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY n_weeks DESC, first_week) = 1 AS is_longest
FROM streaks"""


def athlete_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visited, newly visited and cumulative grid cells per athlete and month."""
    return athletes.athlete_exploration(
        *read_tables(spark, data_dir, "track_points", "activity_uploads")
    )


ATHLETE_EXPLORATION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT athlete_id, date_trunc('month', {paris_date_sql("time")})::DATE AS month_start, {CELL_COLUMNS_SQL}
    FROM ({STORED_POINTS_SQL}) JOIN ({FILE_OWNERS_SQL}) USING (file_name) WHERE time IS NOT NULL AND {USABLE_POSITION_SQL}),
firsts AS (SELECT *, min(month_start) OVER (PARTITION BY athlete_id, cell_lat, cell_lon) AS first_month FROM visits)
SELECT athlete_id, month_start, count(*) AS n_cells, count(*) FILTER (month_start = first_month) AS n_new_cells,
    (sum(n_new_cells) OVER (PARTITION BY athlete_id ORDER BY month_start))::BIGINT AS n_cells_so_far
FROM firsts GROUP BY athlete_id, month_start"""
