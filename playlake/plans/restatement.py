"""Restatement of the stored star schema from new snapshots of the song catalog and state codes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join, union_with_label
from playlake.plans.dimensions import (
    DIM_ARTISTS,
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_SONGS,
    DIM_USERS,
    Dimensions,
    build_dimensions,
)
from playlake.plans.facts import (
    DIMENSION_JOINS,
    DimensionJoin,
    find_hot_join_keys,
    select_join_keys,
)
from playlake.plans.incremental import apply_dimension_changes
from playlake.plans.warehouse import Warehouse
from playlake.plans.wide import FACT_STREAMS
from playlake.session import run_concurrently
from playlake.sources.table import EVENT_DATE
from playlake.workspace import materialize

# Maps each dimension built from the lookup tables to its change column in the report.
_CHANGE_FLAG_COLUMNS = {
    DIM_ARTISTS: "artist_changed",
    DIM_SONGS: "song_changed",
    DIM_LOCATION: "location_changed",
}
_SNAPSHOTS = ("before", "after")


def restate(
    warehouse: Warehouse, listens: DataFrame, songs: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Update the artist, song and location dimensions, and rebuild the affected fact partitions.

    Returns daily counts of `listens`, listens `gained` and `lost` by the dashboard, listens whose keys changed in each
    dimension, and fact rows before and after. Reapplying the same snapshots changes no model, and a rerun resumes
    after a failure. Call `Warehouse.publish` afterwards to expose the result in the catalog.
    """
    old_dims = warehouse.dimensions()
    rebuilt_dims = build_dimensions(listens, songs, state_codes)
    new_dims = dict(
        zip(
            _CHANGE_FLAG_COLUMNS,
            run_concurrently(
                warehouse.spark,
                lambda name: materialize(rebuilt_dims[name]),
                _CHANGE_FLAG_COLUMNS,
            ),
        )
    )

    def with_fact_row_count(df: DataFrame, count_column: str) -> DataFrame:
        counts = (
            warehouse.table(FACT_STREAMS)
            .read()
            .groupBy(EVENT_DATE)
            .agg(F.count("*").alias(count_column))
        )
        return skew_join(df, counts, [EVENT_DATE], "left", nulls_match=True).fillna(
            0, count_column
        )

    daily_impact = materialize(
        with_fact_row_count(
            _compute_listen_impact(listens, old_dims, new_dims), "fact_rows_before"
        )
    )
    changed_dims = {
        name: df for name, df in new_dims.items() if _has_changes(old_dims[name], df)
    }
    apply_dimension_changes(
        warehouse, listens, changed_dims, [daily_impact.filter("is_stale")]
    )
    return with_fact_row_count(daily_impact.drop("is_stale"), "fact_rows_after")


def _compute_listen_impact(
    listens: DataFrame, old_dims: Dimensions, new_dims: Dimensions
) -> DataFrame:
    """Count the affected listens per day without building the fact table, pre-aggregating dimensions to avoid fan-out.

    Each join replaces some listen columns with flags. The user join runs last, once the string columns are pruned.
    """
    df = select_join_keys(listens)
    hot_conditions = find_hot_join_keys(listens, old_dims)
    user_join_keys = ["user_id", EVENT_DATE]
    known_users = DIMENSION_JOINS[DIM_USERS].candidates(old_dims[DIM_USERS])
    known_users = DIMENSION_JOINS[DIM_USERS].join(
        df.select(*user_join_keys).distinct(), known_users, "left_semi"
    )
    hours = (
        DIMENSION_JOINS[DIM_DATETIME]
        .candidates(old_dims[DIM_DATETIME])
        .select("date_hour", F.lit(True).alias("has_hour"))
    )
    df = DIMENSION_JOINS[DIM_DATETIME].join(
        df, hours, "left", hot_conditions.get(DIM_DATETIME)
    )
    for name in (DIM_LOCATION, DIM_SONGS, DIM_ARTISTS):
        df = DIMENSION_JOINS[name].join(
            df,
            _compare_join_results(
                name, DIMENSION_JOINS[name], old_dims[name], new_dims[name]
            ),
            "left",
            hot_conditions.get(name),
        )
    df = skew_join(
        df,
        known_users.withColumn("has_user", F.lit(True)),
        user_join_keys,
        "left",
        hot=hot_conditions.get(DIM_USERS),
    )

    def matches_all_dimensions(snapshot: str) -> Column:
        matches = [
            F.col("has_user"),
            F.col("has_hour"),
            *[F.col(f"{name}_{snapshot}") for name in new_dims],
        ]
        return reduce(operator.and_, matches)

    matched_before, matched_after = map(matches_all_dimensions, _SNAPSHOTS)
    return (
        df.fillna(False)
        .groupBy(EVENT_DATE)
        .agg(
            F.count("*").alias("listens"),
            F.count_if(matched_after & ~matched_before).alias("gained"),
            F.count_if(matched_before & ~matched_after).alias("lost"),
            *[
                F.count_if(column).alias(column)
                for column in _CHANGE_FLAG_COLUMNS.values()
            ],
            F.bool_or(
                reduce(operator.or_, [F.col(f"{name}_stale") for name in new_dims])
            ).alias("is_stale"),
        )
    )


def _compare_join_results(
    name: str, dim_join: DimensionJoin, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    count_before, count_after = map(F.col, _SNAPSHOTS)
    return (
        _count_row_occurrences(dim_join.candidates(old_df), dim_join.candidates(new_df))
        .groupBy(*dim_join.criteria)
        .agg(
            *[
                F.bool_or(F.col(snapshot) > 0).alias(f"{name}_{snapshot}")
                for snapshot in _SNAPSHOTS
            ],
            F.bool_or((count_before > 0) != (count_after > 0)).alias(
                _CHANGE_FLAG_COLUMNS[name]
            ),
            F.bool_or(count_before != count_after).alias(f"{name}_stale"),
        )
    )


def _has_changes(old_df: DataFrame, new_df: DataFrame) -> bool:
    return (
        not _count_row_occurrences(old_df, new_df)
        .filter(F.col("before") != F.col("after"))
        .isEmpty()
    )


def _count_row_occurrences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with its `before` and `after` occurrence counts."""
    combined = union_with_label(dict(zip(_SNAPSHOTS, (old_df, new_df))), "edition")
    return combined.groupBy(*old_df.columns).agg(
        *[
            F.count_if(F.col("edition") == snapshot).alias(snapshot)
            for snapshot in _SNAPSHOTS
        ]
    )
