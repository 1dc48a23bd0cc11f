"""Athlete comparisons, leaderboards and progress metrics.

An activity is attributed to an athlete only if no other athlete uploaded the same file name. This excludes
the default file names shared by many devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.dates import (
    DEFAULT_TIME_ZONE,
    MICROS_PER_SECOND,
    local_date,
    local_month,
    local_week,
)
from switchback.functions.geo import grid_cell, is_valid_position
from switchback.functions.sql import alias_columns
from switchback.operators.ordering import (
    ROW_NUMBER,
    OrderedGroups,
    RunningAggregate,
    order_groups,
)
from switchback.operators.ranking import most_frequent_sql
from switchback.operators.selection import TOTAL_AGGREGATES
from switchback.scratch import materialize

LEADERBOARD_PLACES = 3
_FOUR_WEEKS_US = 28 * 86_400 * MICROS_PER_SECOND


def file_owners(uploads: DataFrame) -> DataFrame:
    """Return `file_name` and `athlete_id` for files uploaded by exactly one known athlete."""
    uploader_id_ranges = uploads.groupBy("file_name").agg(
        *alias_columns(least_id="min(athlete_id)", greatest_id="max(athlete_id)")
    )
    return uploader_id_ranges.filter("least_id = greatest_id").selectExpr(
        "file_name", "least_id AS athlete_id"
    )


def group_members(athletes: DataFrame) -> DataFrame:
    """Return `athlete_id` and `group_id` for athletes who belong to a group (family or club)."""
    return athletes.filter("group_id IS NOT NULL").select("athlete_id", "group_id")


def athlete_comparison(
    summary: DataFrame, uploads: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Return each athlete's totals, longest distance, most frequent type and share of their group's distance."""
    type_totals = (
        summary.join(file_owners(uploads), "file_name")
        .groupBy("athlete_id", "activity_type")
        .agg(
            *alias_columns(
                n_activities="count(*)",
                **TOTAL_AGGREGATES,
                longest_km="max(total_distance_km)",
            )
        )
    )
    athlete_totals = (
        athletes.join(type_totals, "athlete_id", "left")
        .groupBy("athlete_id", "group_id")
        .agg(
            *alias_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("n_activities", *TOTAL_AGGREGATES)
                },
                longest_km="max(longest_km)",
                main_type=most_frequent_sql("activity_type", "n_activities"),
            )
        )
    )
    athlete_totals = materialize(athlete_totals, "athlete-totals")
    group_totals = materialize(
        athlete_totals.groupBy("group_id").agg(
            *alias_columns(group_km="sum(total_km)")
        ),
        "group-totals",
    )
    return athlete_totals.join(group_totals, "group_id", "left").selectExpr(
        *athlete_totals.columns, "try_divide(total_km, group_km) AS group_share"
    )


def group_leaderboard(
    summary: DataFrame,
    uploads: DataFrame,
    athletes: DataFrame,
    max_rank: int = LEADERBOARD_PLACES,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Return the top athletes by distance for each group and month. Ties share a rank."""
    monthly_totals = (
        _join_timed_activities_to_owners(summary, uploads)
        .groupBy(
            "athlete_id", local_month("start_time", time_zone).alias("month_start")
        )
        .agg(*alias_columns(n_activities="count(*)", **TOTAL_AGGREGATES))
    )
    # Spark applies the rank limit in each task before the shuffle, so a large group does not cause skew.
    ranked = monthly_totals.join(group_members(athletes), "athlete_id").selectExpr(
        "group_id",
        "month_start",
        "athlete_id",
        "rank() OVER (PARTITION BY group_id, month_start ORDER BY round(total_km, 6) DESC) AS rank_no",
        "n_activities",
        "total_km",
        "total_dplus_m",
    )
    return ranked.filter(f"rank_no <= {max_rank:d}")


def athlete_progress(
    summary: DataFrame, uploads: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return the athlete's year-to-date distance, rolling 28-day distance and personal-best flag per activity."""
    order_cols = ["start_time", "file_name"]
    activities = (
        _join_timed_activities_to_owners(summary, uploads)
        .filter("total_distance_km IS NOT NULL")
        .withColumn("day", local_date("start_time", time_zone))
        .selectExpr(
            "athlete_id",
            *order_cols,
            "activity_type",
            "total_distance_km",
            "year(day) AS year",
        )
    )
    by_athlete = order_groups(
        materialize(activities, "outings"), ["athlete_id"], order_cols
    )
    with_seq_no = by_athlete.accumulate(seq_no=ROW_NUMBER).to_frame()

    by_year = by_athlete.regroup(with_seq_no, ["athlete_id", "year"], order_cols)
    with_ytd = by_year.accumulate(
        year_to_date_km=RunningAggregate("sum", "total_distance_km")
    ).to_frame()

    by_type = by_athlete.regroup(with_ytd, ["athlete_id", "activity_type"], order_cols)
    with_previous_best = by_type.accumulate(
        record_km=RunningAggregate("max", by_type.lag("total_distance_km"))
    ).to_frame()

    return _with_rolling_28_day_sum(by_athlete, with_previous_best).selectExpr(
        "file_name",
        "athlete_id",
        "seq_no",
        "start_time",
        "activity_type",
        "total_distance_km",
        "year_to_date_km",
        "last_28_days_km",
        "record_km IS NULL OR total_distance_km > record_km AS is_record",
    )


def weekly_streaks(
    summary: DataFrame, uploads: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return each athlete's streaks of consecutive active weeks.

    Window partitions stay small, with at most one row per calendar week.
    """
    weekly_totals = (
        _join_timed_activities_to_owners(summary, uploads)
        .groupBy("athlete_id", local_week("start_time", time_zone).alias("week"))
        .agg(
            *alias_columns(
                n_activities="count(*)", total_km=TOTAL_AGGREGATES["total_km"]
            )
        )
    )
    streaks = (
        weekly_totals.selectExpr(
            "*",
            "unix_date(week) - 7 * row_number() OVER (PARTITION BY athlete_id ORDER BY week) AS streak",
        )
        .groupBy("athlete_id", "streak")
        .agg(
            *alias_columns(
                first_week="min(week)",
                last_week="max(week)",
                n_weeks="INT(count(*))",
                n_activities="sum(n_activities)",
                total_km="sum(total_km)",
            )
        )
    )
    return streaks.selectExpr(
        "* EXCEPT (streak)",
        "row_number() OVER (PARTITION BY athlete_id ORDER BY n_weeks DESC, first_week) = 1 AS is_longest",
    )


def athlete_exploration(
    points: DataFrame, uploads: DataFrame, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Count visited, newly visited and cumulative distinct grid cells per athlete and month."""
    visits = (
        points.filter(is_valid_position())
        .filter("time IS NOT NULL")
        .select(
            "file_name",
            *grid_cell(),
            local_month("time", time_zone).alias("month_start"),
        )
        .distinct()
    )
    # The number of calendar months bounds both the per-cell array and the per-athlete window partition below.
    cell_months = (
        visits.join(materialize(file_owners(uploads), "owners"), "file_name")
        .groupBy("athlete_id", "cell_lat", "cell_lon")
        .agg(*alias_columns(months="sort_array(collect_set(month_start))"))
    )
    monthly_counts = (
        cell_months.selectExpr(
            "athlete_id", "posexplode(months) AS (n_earlier_months, month_start)"
        )
        .groupBy("athlete_id", "month_start")
        .agg(
            *alias_columns(
                n_cells="count(*)", n_new_cells="count_if(n_earlier_months = 0)"
            )
        )
    )
    return monthly_counts.selectExpr(
        "*",
        "sum(n_new_cells) OVER (PARTITION BY athlete_id ORDER BY month_start) AS n_cells_so_far",
    )


def _join_timed_activities_to_owners(
    summary: DataFrame, uploads: DataFrame
) -> DataFrame:
    return summary.filter("start_time IS NOT NULL").join(
        file_owners(uploads), "file_name"
    )


def _with_rolling_28_day_sum(
    by_athlete: OrderedGroups, activities: DataFrame
) -> DataFrame:
    """Add `last_28_days_km` using two running sums, which, unlike a sliding sum, can be split across tasks.

    Time is bucketed into 28-day periods. An activity's window covers its own period up to and including
    the activity, plus the previous period from the same offset onwards. To compute the second part, each
    row is duplicated into the next period and flagged with `is_echo`.
    """
    with_period = activities.selectExpr(
        "*",
        f"-pmod(unix_micros(start_time), {_FOUR_WEEKS_US}) AS countdown",
        "unix_micros(start_time) + countdown AS period",
    )
    by_period = by_athlete.regroup(with_period, ["athlete_id", "period"], ["seq_no"])
    with_shifted_copies = (
        by_period.accumulate(own_period_km=RunningAggregate("sum", "total_distance_km"))
        .to_frame()
        .selectExpr(
            "*",
            f"stack(2, period, false, period + {_FOUR_WEEKS_US}, true) AS (felt_in, is_echo)",
        )
    )
    by_period_reversed = by_athlete.regroup(
        with_shifted_copies,
        ["athlete_id", "felt_in"],
        ["countdown", "is_echo", "seq_no"],
    )
    return (
        by_period_reversed.accumulate(
            period_before_km=RunningAggregate(
                "sum", "IF(is_echo, total_distance_km, 0)"
            )
        )
        .to_frame()
        .filter("NOT is_echo")
        .selectExpr("*", "own_period_km + period_before_km AS last_28_days_km")
    )
