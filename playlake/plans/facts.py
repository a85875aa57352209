"""The listen fact table and its dimension key lookups.

The user, artist, song and location dimensions all grow with the service, so no join forces a broadcast. Spark
broadcasts a dimension if its stored size allows. For larger ones, the hot keys (guests, the top artist) are salted.

A small part of the song catalog accounts for most plays. If the full catalog is too large to broadcast, those hot
songs are resolved once and broadcast separately, so only the remaining listens are shuffled for the song and artist joins.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import pack_key_sql, unpack_key_sql
from playlake.functions.text import clean_artist_name
from playlake.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    hot_keys,
    filter_to_hot_keys,
    skew_join,
)
from playlake.operators.ranking import top_k_per_group
from playlake.plans.dimensions import (
    DIM_ARTISTS,
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_SONGS,
    DIM_USERS,
    UNKNOWN_MEMBERS,
    Dimensions,
    unknown_key,
)
from playlake.plans.user_history import is_nonempty_version, is_valid_on
from playlake.sources.table import EVENT_DATE, with_event_date
from playlake.workspace import materialize


@dataclass(frozen=True)
class DimensionJoin:
    """The join specification between the fact table and one dimension."""

    key: str
    # Maps each join key from `select_join_keys` to the dimension column it must equal.
    match: dict[str, str]
    versioned: bool = False

    @property
    def criteria(self) -> list[str]:
        """The columns of `candidates` used in the join condition."""
        return [
            *self.match,
            *(["row_activation_date", "row_expiration_date"] if self.versioned else []),
        ]

    def candidates(self, dimension: DataFrame) -> DataFrame:
        """Select the join columns, aliased to their listen-side names, and the key of each matchable dimension row."""
        df = dimension.filter(is_nonempty_version()) if self.versioned else dimension
        return df.select(
            *[F.col(self.match.get(name, name)).alias(name) for name in self.criteria],
            self.key,
        )

    def join(
        self,
        listens: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        hot: Column | None = None,
    ) -> DataFrame:
        """Join listens, as returned by `select_join_keys`, to a lookup that has the `criteria` columns."""
        validity_condition = is_valid_on(EVENT_DATE) if self.versioned else None
        return skew_join(
            listens, lookup, list(self.match), how, where=validity_condition, hot=hot
        )


DIMENSION_JOINS = {
    DIM_USERS: DimensionJoin("user_key", {"user_id": "user_id"}, versioned=True),
    DIM_ARTISTS: DimensionJoin("artist_key", {"artist_name": "name"}),
    DIM_SONGS: DimensionJoin(
        "song_key", {"artist_name": "artist_name", "song": "title"}
    ),
    DIM_DATETIME: DimensionJoin("date_key", {"date_hour": "date_hour"}),
    DIM_LOCATION: DimensionJoin(
        "location_key",
        {"city": "city", "state": "state_code", "lat": "latitude", "lon": "longitude"},
    ),
}

FACT_COLUMNS = [*[dim_join.key for dim_join in DIMENSION_JOINS.values()], "ts"]
SURROGATE_KEYS = [
    dim_join.key for name, dim_join in DIMENSION_JOINS.items() if name != DIM_DATETIME
]

# Estimated stored size of an artist name, a song title and their two packed keys.
_BYTES_PER_HOT_SONG = 64


def pack_keys(df: DataFrame) -> DataFrame:
    """Pack any surrogate key columns in the DataFrame to reduce shuffle size."""
    return df.withColumns(
        {key: F.expr(pack_key_sql(key)) for key in SURROGATE_KEYS if key in df.columns}
    )


def unpack_keys(df: DataFrame) -> DataFrame:
    """Restore the surrogate keys packed by `pack_keys`."""
    return df.withColumns(
        {
            key: F.expr(unpack_key_sql(key))
            for key in SURROGATE_KEYS
            if key in df.columns
        }
    )


def _time_columns() -> dict[str, Column]:
    return {EVENT_DATE: F.to_date("ts"), "date_hour": F.date_trunc("hour", "ts")}


def select_join_keys(listens: DataFrame) -> DataFrame:
    """Select the columns used to join listens to the dimensions."""
    return listens.select(
        "ts",
        *[value.alias(name) for name, value in _time_columns().items()],
        clean_artist_name("artist").alias("artist_name"),
        *["song", "user_id", "level", "city", "state", "lat", "lon"],
    )


def find_hot_join_keys(listens: DataFrame, dimensions: Dimensions) -> dict[str, Column]:
    """Return the listens' `hot_keys` for each dimension that is too large to broadcast."""
    large_dim_keys = {
        name: list(dim_join.match)
        for name, dim_join in DIMENSION_JOINS.items()
        if not fits_broadcast(dimensions[name])
    }
    return hot_keys(select_join_keys(listens), large_dim_keys)


def build_fact(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per listen and combination of matching dimension rows, rebalanced by day for writing.

    Every listen is preserved: an unmatched dimension yields a null key, and multiple matches fan out.
    """
    df = select_join_keys(listens)
    hot_conditions = find_hot_join_keys(listens, dimensions)
    lookups = {
        name: pack_keys(dim_join.candidates(dimensions[name]))
        for name, dim_join in DIMENSION_JOINS.items()
    }

    def join_dimensions(subset: DataFrame, dim_names: Iterable[str]) -> DataFrame:
        for name in dim_names:
            # Recompute the date and hour for each join to keep them out of the other joins' shuffles.
            subset = DIMENSION_JOINS[name].join(
                subset.withColumns(_time_columns()),
                lookups[name],
                "left",
                hot_conditions.get(name),
            )
        return subset

    # Run the joins that replace long strings with a key before those that widen the row.
    hot_song_lookup = _build_hot_song_lookup(df, lookups)
    song_join_keys = DIMENSION_JOINS[DIM_SONGS].criteria
    remaining_listens = (
        df
        if hot_song_lookup is None
        else skew_join(df, hot_song_lookup, song_join_keys, "left_anti")
    )
    joined = join_dimensions(remaining_listens, [DIM_LOCATION, DIM_SONGS, DIM_ARTISTS])
    if hot_song_lookup is not None:
        joined = joined.unionByName(
            join_dimensions(
                skew_join(df, hot_song_lookup, song_join_keys), [DIM_LOCATION]
            )
        )
    joined = join_dimensions(joined, [DIM_USERS, DIM_DATETIME])
    by_day = with_event_date(joined.select(*FACT_COLUMNS)).hint("rebalance", EVENT_DATE)
    return unpack_keys(by_day).select(*FACT_COLUMNS)


def _build_hot_song_lookup(listens: DataFrame, lookups: Dimensions) -> DataFrame | None:
    """Build a lookup of all song and artist key combinations for as many of the top songs as can be broadcast.

    Returns None if the full song catalog can be broadcast, or if even this lookup cannot.
    """
    max_songs = get_broadcast_threshold(listens.sparkSession) // _BYTES_PER_HOT_SONG
    if max_songs <= 0 or fits_broadcast(lookups[DIM_SONGS]):
        return None
    hot_songs = filter_to_hot_keys(
        listens, lookups[DIM_SONGS], DIMENSION_JOINS[DIM_SONGS].criteria, max_songs
    )
    hot_song_lookup = materialize(
        DIMENSION_JOINS[DIM_ARTISTS].join(hot_songs, lookups[DIM_ARTISTS], "left")
    )
    return hot_song_lookup if fits_broadcast(hot_song_lookup) else None


def build_fact_one_per_listen(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build exactly one fact row per listen, so that plays are not double-counted.

    Each dimension is first deduplicated on its join keys, so the joins never fan out and listens need no row ID.
    The smallest key breaks ties, and an unmatched artist, song or location falls back to the unknown member.
    """
    df = select_join_keys(listens)
    hot_conditions = find_hot_join_keys(listens, dimensions)
    user_join_keys = ["user_id", EVENT_DATE, "level"]
    versions = resolve_user_versions(
        df.select(*user_join_keys).distinct(), dimensions[DIM_USERS]
    ).drop("version_level")
    df = skew_join(
        df,
        versions,
        user_join_keys,
        "left",
        nulls_match=True,
        hot=hot_conditions.get(DIM_USERS),
    )

    for name, dim_join in DIMENSION_JOINS.items():
        if not dim_join.versioned:
            deduplicated = (
                dim_join.candidates(dimensions[name])
                .groupBy(*dim_join.criteria)
                .agg(F.min(dim_join.key).alias(dim_join.key))
            )
            df = dim_join.join(df, deduplicated, "left", hot_conditions.get(name))
    fallbacks = {
        DIMENSION_JOINS[name].key: F.coalesce(
            DIMENSION_JOINS[name].key, unknown_key(name)
        )
        for name in UNKNOWN_MEMBERS
    }
    return df.withColumns(fallbacks).select(*FACT_COLUMNS)


def resolve_user_versions(user_days: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Look up one `user_key` and its `version_level` for each distinct (user, day, level) row.

    Among the versions valid on that day, prefer the listen's own level, then the latest version, then the smallest key.
    """
    dim_join = DIMENSION_JOINS[DIM_USERS]
    versions = dim_users.filter(is_nonempty_version()).select(
        *dim_join.criteria, dim_join.key, F.col("level").alias("version_level")
    )
    same_level = F.coalesce(F.col("level") == F.col("version_level"), F.lit(False))
    order_by = [same_level.desc(), F.desc("row_activation_date"), dim_join.key]
    best_matches = top_k_per_group(
        dim_join.join(user_days, versions), user_days.columns, order_by, 1
    )
    return best_matches.select(*user_days.columns, dim_join.key, "version_level")
