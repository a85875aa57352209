"""Star schema audits that reconcile dashboard play counts with the staged listens."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import is_member
from playlake.operators.joins import skew_join, union_with_label
from playlake.plans.dimensions import (
    DIM_ARTISTS,
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_SONGS,
    DIM_USERS,
    Dimensions,
)
from playlake.plans.facts import (
    DIMENSION_JOINS,
    resolve_user_versions,
    find_hot_join_keys,
    select_join_keys,
)
from playlake.plans.wide import compute_fan_out
from playlake.sources.table import EVENT_DATE

_UNMATCHED_COLUMNS = {
    DIM_USERS: "no_user",
    DIM_ARTISTS: "no_artist",
    DIM_SONGS: "no_song",
    DIM_LOCATION: "no_location",
    DIM_DATETIME: "no_date",
}


def find_duplicate_keys(dimensions: Dimensions) -> DataFrame:
    """Find duplicate hashed surrogate keys in each dimension; a `distinct_rows` of 1 means exact duplicates."""

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
        )

    hashed_dims = [name for name in DIMENSION_JOINS if name != DIM_DATETIME]
    return union_with_label(
        {
            name: find_duplicates(dimensions[name], DIMENSION_JOINS[name].key)
            for name in hashed_dims
        },
        "dimension",
    )


def audit_dimension_joins(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return daily counts of unmatched listens per dimension, listens duplicated by fan-out, and output rows.

    A listen's row counts in the fact table and the wide view are products of its match counts per dimension,
    so neither needs to be built.
    """
    joined = select_join_keys(listens)
    hot_keys = find_hot_join_keys(listens, dimensions)
    for name, dim_join in DIMENSION_JOINS.items():
        fan_out = compute_fan_out(dimensions[name], dim_join)
        renames = {"fact_rows": f"{name}_fact", "wide_rows": f"{name}_wide"}
        join_keys = list(dim_join.match)
        if dim_join.versioned:
            # Validity periods can overlap. Sum their fan-out per day first, so the join keeps one row per listen.
            join_keys.append(EVENT_DATE)
            versions = dim_join.join(
                select_join_keys(listens).select(*join_keys).distinct(), fan_out
            )
            fan_out = versions.groupBy(*join_keys).agg(
                *[F.sum(column).alias(column) for column in renames]
            )
        joined = skew_join(
            joined,
            fan_out.withColumnsRenamed(renames),
            join_keys,
            "left",
            hot=hot_keys.get(name),
        )

    fact_rows = math.prod(
        F.coalesce(f"{name}_fact", F.lit(1)) for name in DIMENSION_JOINS
    )
    wide_rows = math.prod(F.col(f"{name}_wide") for name in DIMENSION_JOINS)
    return joined.groupBy(EVENT_DATE).agg(
        F.count("*").alias("listens"),
        *[
            F.count_if(F.isnull(f"{name}_fact")).alias(column)
            for name, column in _UNMATCHED_COLUMNS.items()
        ],
        F.count_if(wide_rows.isNull()).alias("dropped"),
        F.count_if(fact_rows > 1).alias("multiplied"),
        F.sum(fact_rows).alias("fact_rows"),
        F.zeroifnull(F.sum(wide_rows)).alias("wide_rows"),
    )


def compute_calendar_coverage(listens: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Count listens for every hour in `dim_datetime`. A zero between busy hours suggests an outage or missing load."""
    hourly_counts = (
        select_join_keys(listens)
        .groupBy("date_hour")
        .agg(F.count("*").alias("listens"))
    )
    return (
        dim_datetime.join(hourly_counts, "date_hour", "left")
        .select(*dim_datetime.columns, "listens")
        .fillna(0)
    )


def audit_level_attribution(listens: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Count daily member listens by the event's `level` and the `credited_level` of the matching user version.

    User versions have daily granularity, so on the day of a change the dashboard attributes every listen to the
    final level. Rows where the two levels differ quantify that error. A listen that matches several versions is
    counted once, under the version assigned by the one-row-per-listen fact table.
    """
    counts = (
        select_join_keys(listens)
        .filter(is_member())
        .groupBy("user_id", EVENT_DATE, "level")
        .count()
    )
    attributed_counts = resolve_user_versions(counts, dim_users).withColumnRenamed(
        "version_level", "credited_level"
    )
    return attributed_counts.groupBy(EVENT_DATE, "level", "credited_level").agg(
        F.sum("count").alias("listens")
    )
