"""The dashboard's denormalized wide view, and helpers that count its rows without materializing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.functions.keys import pack_key_sql, unpack_key_sql
from playlake.operators.joins import skew_join
from playlake.plans.dimensions import (
    DIM_ARTISTS,
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_SONGS,
    DIM_USERS,
    Dimensions,
)
from playlake.plans.facts import (
    FACT_COLUMNS,
    DIMENSION_JOINS,
    SURROGATE_KEYS,
    DimensionJoin,
    find_hot_join_keys,
    select_join_keys,
)
from playlake.workspace import materialize, materialize_with_metrics

FACT_STREAMS = "fact_streams"
WIDE_STREAMS = "wide_streams"

# Dimension name -> hash of the packed key -> number of salt buckets.
HotKeys = dict[str, dict[int, int]]

# Attributes selected after each dimension's key, as view column -> dimension column.
WIDE_VIEW_COLUMNS = {
    DIM_USERS: {
        "first_name": "first_name",
        "last_name": "last_name",
        "gender": "gender",
        "level": "level",
        "user_id": "user_id",
        "current_user_row": "current_row",
    },
    DIM_ARTISTS: {
        "artist_latitude": "latitude",
        "artist_longitude": "longitude",
        "artist_name": "name",
    },
    DIM_SONGS: {"song_duration": "duration", "tempo": "tempo", "song_name": "title"},
    DIM_DATETIME: {
        "date_hour": "date_hour",
        "day_of_month": "day_of_month",
        "day_of_week": "day_of_week",
    },
    DIM_LOCATION: {
        "city": "city",
        "state": "state_name",
        "latitude": "latitude",
        "longitude": "longitude",
    },
}


def build_wide_view_sql(
    schema: str, hot_keys: HotKeys, large_dimensions: Sequence[str] = ()
) -> str:
    """Build the SELECT that joins the fact table in a catalog schema to its five dimensions.

    Fact rows with a null key are dropped, and duplicate dimension keys cause fan-out. Each of the `large_dimensions`
    needs a shuffle, so they are joined before the others widen the rows, and keys are packed to reduce shuffle size.
    The user join has the highest fan-out, so no shuffle follows it. For `hot_keys`, fact rows are salted by timestamp
    and dimension rows are replicated once per salt.
    """
    packed_keys = SURROGATE_KEYS if large_dimensions or hot_keys else []

    def build_subquery(name: str, columns: Sequence[str]) -> str:
        select_exprs = [
            f"{pack_key_sql(column)} AS {column}" if column in packed_keys else column
            for column in columns
        ]
        return f"(SELECT {', '.join(select_exprs)} FROM {schema}.{name})"

    columns, joins = [], {}
    for name, dim_join in DIMENSION_JOINS.items():
        fact_key = f"fact.{dim_join.key}"
        columns.append(
            f"{unpack_key_sql(fact_key)} AS {dim_join.key}"
            if dim_join.key in packed_keys
            else fact_key
        )
        columns += [
            f"{name}.{source} AS {alias}"
            for alias, source in WIDE_VIEW_COLUMNS[name].items()
        ]
        subquery = build_subquery(
            name, [dim_join.key, *WIDE_VIEW_COLUMNS[name].values()]
        )
        condition = f"{fact_key} = {name}.{dim_join.key}"
        if hot_keys.get(name):
            cases = " ".join(
                f"WHEN {key_hash} THEN {num_salts}"
                for key_hash, num_salts in sorted(hot_keys[name].items())
            )
            dim_num_salts, fact_num_salts = (
                f"CASE hash({key}) {cases} ELSE 1 END"
                for key in (dim_join.key, fact_key)
            )
            subquery = f"(SELECT *, explode(sequence(0, {dim_num_salts} - 1)) AS salt FROM {subquery})"
            condition += f" AND pmod(hash(fact.ts), {fact_num_salts}) = {name}.salt"
        joins[name] = f"JOIN {subquery} AS {name} ON {condition}"
    ordered_joins = " ".join(
        joins[name]
        for name in sorted(
            reversed(DIMENSION_JOINS), key=lambda name: name not in large_dimensions
        )
    )
    return f"SELECT {', '.join(columns)}, fact.ts FROM {build_subquery(FACT_STREAMS, FACT_COLUMNS)} AS fact {ordered_joins}"


def find_wide_view_hot_keys(
    fact: DataFrame, dimensions: Dimensions, num_slices: int
) -> DataFrame:
    """Return `dimension`, `key_hash` and the number of `salts` for keys with over 1 / `num_slices` of the view's rows.

    Skew is measured on join output, whereas adaptive query execution only sees join input. The fact table's keys
    come from these dimensions, so only the few duplicate dimension keys need a lookup, and only by hash.
    """
    keys = [dim_join.key for dim_join in DIMENSION_JOINS.values()]
    weighted_fact = fact.filter(all_not_null(*keys)).select(
        *[F.hash(key).alias(key) for key in keys], F.lit(1).alias("plays")
    )
    for name, dim_join in DIMENSION_JOINS.items():
        duplicate_keys = (
            dimensions[name].groupBy(dim_join.key).count().filter(F.col("count") > 1)
        )
        fan_out = materialize(
            duplicate_keys.groupBy(F.hash(dim_join.key).alias(dim_join.key)).agg(
                F.max("count").alias("count")
            )
        )
        weighted_fact = _weight_plays(
            skew_join(weighted_fact, fan_out, [dim_join.key], "left").fillna(1, "count")
        )
    key_hashes = F.map_from_arrays(F.lit(list(DIMENSION_JOINS)), F.array(*keys))
    key_counts = weighted_fact.select(
        F.explode(key_hashes).alias("dimension", "key_hash"),
        F.col("plays").alias("row_count"),
    )
    key_counts, metrics = materialize_with_metrics(
        key_counts.groupBy("dimension", "key_hash").agg(
            F.sum("row_count").alias("rows")
        ),
        rows=F.sum("rows") / len(keys),
    )
    num_salts = F.ceil(F.col("rows") / F.lit(metrics["rows"]) * num_slices).alias(
        "salts"
    )
    return key_counts.select("dimension", "key_hash", num_salts).filter(
        F.col("salts") > 1
    )


def count_wide_rows(fact_counts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute the view's `row_count` and `distinct_rows` per `user_key` from the counts of distinct fact rows.

    An account that changes level a thousand times a day fans each listen out to hundreds of view rows; here that
    costs one multiplication. Both counts are null for keys that the view drops. Each join key is no longer needed
    after its join, so the small dimensions are joined first and the counts are aggregated before the user join.
    """
    for name, dim_join in reversed(DIMENSION_JOINS.items()):
        if name == DIM_USERS:
            totals = [
                F.sum(column).alias(column) for column in ("row_count", "distinct_rows")
            ]
            fact_counts = fact_counts.groupBy(dim_join.key).agg(*totals)
        variants = (
            dimensions[name]
            .groupBy(dim_join.key, *WIDE_VIEW_COLUMNS[name].values())
            .count()
        )
        fan_out = variants.groupBy(dim_join.key).agg(
            F.sum("count").alias("copies"), F.count("*").alias("variants")
        )
        scaled_counts = {
            "row_count": F.col("row_count") * F.col("copies"),
            "distinct_rows": F.col("distinct_rows") * F.col("variants"),
        }
        fact_counts = (
            skew_join(fact_counts, fan_out, [dim_join.key], "left")
            .withColumns(scaled_counts)
            .drop("copies", "variants")
        )
    return fact_counts


def compute_fan_out(dimension: DataFrame, dim_join: DimensionJoin) -> DataFrame:
    """Count the `fact_rows` and `wide_rows` that one matching listen produces, per value of the join criteria."""
    key_counts = dimension.groupBy(dim_join.key).agg(F.count("*").alias("copies"))
    return (
        skew_join(dim_join.candidates(dimension), key_counts, [dim_join.key])
        .groupBy(*dim_join.criteria)
        .agg(F.count("*").alias("fact_rows"), F.sum("copies").alias("wide_rows"))
    )


def count_plays(
    listens: DataFrame, dimensions: Dimensions, columns: Sequence[str]
) -> DataFrame:
    """Return the given wide view columns with `plays`, the number of view rows that each row represents.

    Summing `plays` is equivalent to counting the view's rows but much cheaper: the listens go through five joins
    instead of ten, and duplicate dimension rows increase a weight instead of causing fan-out.
    """
    columns_by_dimension = {
        name: [column for column in columns if column in view_columns]
        for name, view_columns in WIDE_VIEW_COLUMNS.items()
    }
    columns_by_dimension = {
        name: view_columns
        for name, view_columns in columns_by_dimension.items()
        if view_columns
    }

    plays = select_join_keys(listens).withColumn("plays", F.lit(1))
    hot_keys = find_hot_join_keys(listens, dimensions)
    for name, dim_join in DIMENSION_JOINS.items():
        if name in columns_by_dimension:
            weights = (
                dim_join.candidates(dimensions[name])
                .groupBy(*dim_join.criteria, dim_join.key)
                .count()
            )
        else:
            weights = compute_fan_out(dimensions[name], dim_join).select(
                *dim_join.criteria, F.col("wide_rows").alias("count")
            )
        plays = _weight_plays(dim_join.join(plays, weights, hot=hot_keys.get(name)))

    plays = plays.groupBy(
        *[DIMENSION_JOINS[name].key for name in columns_by_dimension]
    ).agg(F.sum("plays").alias("plays"))
    for name, view_columns in columns_by_dimension.items():
        key = DIMENSION_JOINS[name].key
        attributes = dimensions[name].groupBy(
            key,
            *[
                F.col(WIDE_VIEW_COLUMNS[name][column]).alias(column)
                for column in view_columns
            ],
        )
        plays = _weight_plays(skew_join(plays, attributes.count(), [key]))
    return plays.select(*columns, "plays")


def _weight_plays(df: DataFrame) -> DataFrame:
    return df.withColumn("plays", F.col("plays") * F.col("count")).drop("count")
