"""Incremental updates that merge new listens into the stored star schema without a full rebuild.

Both jobs take `listens`, all listens staged so far, and `batch`, the newly arrived subset. The batch only determines
which users and days to update; their rows are recomputed from `listens`. Late-arriving listens can therefore
correct history, and merges are idempotent and safe to apply out of order.

The hourly runs that the user dimension is built from are stored alongside it. The first merge computes them from the
full history. Later merges read only the listens of the affected days.

A few late listens can touch most of the fact table's daily partitions, so such partitions are patched. Each fact row
has its listen's `ts`, which determines its hash slot: listens in stale slots are joined to the dimensions again,
and rows in all other slots are copied unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.events import all_not_null
from playlake.operators.joins import salted_join, skew_join, union_all
from playlake.operators.periods import filter_by_dates
from playlake.operators.slots import SLOT, SlotBitmap, hash_slot
from playlake.plans.dimensions import (
    DIM_LOCATION,
    DIM_USERS,
    NOT_AVAILABLE,
    Dimensions,
    get_distinct_locations,
    build_location_rows,
)
from playlake.plans.facts import DIMENSION_JOINS, build_fact, select_join_keys
from playlake.plans.user_history import build_dim_users_from_runs, build_hourly_runs
from playlake.plans.warehouse import Warehouse, get_runs_table
from playlake.plans.wide import FACT_STREAMS
from playlake.session import run_concurrently
from playlake.sources.table import EVENT_DATE, Table, with_event_date
from playlake.workspace import materialize

_STALE_DAYS = "stale_days"
_USER_DAY = ("user_id", EVENT_DATE)

# Each patch adds a file to a partition. It is rebuilt once it has this many more files than its row count requires.
_SPARE_FILES = 8
_ROWS_PER_FILE = 100_000


def merge_user_history(dim_users: Table, listens: DataFrame, batch: DataFrame) -> None:
    """Rebuild the history of the users in the batch, leaving all other users' rows unchanged."""
    unaffected_users = skew_join(
        dim_users.read(), _get_batch_user_ids(batch), ["user_id"], "left_anti"
    )
    dim_users.replace(
        unaffected_users.unionByName(
            build_dim_users_from_runs(_update_hourly_runs(dim_users, listens, batch))
        )
    )


def merge_listens(
    warehouse: Warehouse, listens: DataFrame, batch: DataFrame, state_codes: DataFrame
) -> list[str]:
    """Merge new users, versions and locations, rewrite the affected fact partitions, and return their dates.

    Call `Warehouse.publish` afterwards to expose the result in the catalog.
    """
    user_ids = _get_batch_user_ids(batch)
    user_runs = _update_hourly_runs(warehouse.table(DIM_USERS), listens, batch)
    old_users = warehouse.read(DIM_USERS)
    old_locations = warehouse.read(DIM_LOCATION)
    # Both sides contain the unknown member, so `exceptAll` removes it along with the existing locations.
    unseen_locations = build_location_rows(
        get_distinct_locations(batch, state_codes)
    ).exceptAll(old_locations)
    new_versions, new_locations = run_concurrently(
        warehouse.spark,
        materialize,
        [build_dim_users_from_runs(user_runs), unseen_locations],
    )

    old_versions = skew_join(old_users, user_ids, ["user_id"], "left_semi")
    changed_user_days = materialize(
        _find_changed_user_days(user_runs, old_versions, new_versions)
    )
    affected_dfs = [
        with_event_date(batch),
        salted_join(
            filter_by_dates(listens, changed_user_days),
            changed_user_days,
            _USER_DAY,
            "left_semi",
        ),
        find_ambiguous_location_days(listens, new_locations),
    ]
    dimensions = {
        DIM_USERS: skew_join(old_users, user_ids, ["user_id"], "left_anti").unionByName(
            new_versions
        ),
        DIM_LOCATION: old_locations.unionByName(new_locations),
    }
    return apply_dimension_changes(
        warehouse,
        listens,
        dimensions,
        [df.withColumn(SLOT, hash_slot("ts")) for df in affected_dfs],
    )


def apply_dimension_changes(
    warehouse: Warehouse,
    listens: DataFrame,
    dimensions: Dimensions,
    affected_dfs: list[DataFrame],
) -> list[str]:
    """Replace `dimensions`, rewrite the fact partition for each `event_date` in `affected_dfs`, and return those dates.

    A row with a `slot` marks as stale only that day's listens whose `ts` hashes to the slot.

    Stale markers are persisted before the dimensions are overwritten, because the affected days can only be derived
    from the old dimensions. After a failure, the next run picks up the markers and finishes the rewrite.
    """
    marker_table = warehouse.table(_STALE_DAYS)
    fact = warehouse.table(FACT_STREAMS)
    new_markers = materialize(
        union_all(map(_to_stale_markers, affected_dfs)).distinct()
    )
    if not new_markers.isEmpty():
        marker_table.append(new_markers)
    warehouse.store_dimensions(dimensions)

    stale_markers = _to_stale_markers(marker_table.read_like(new_markers))
    days = fact.partitions_in(stale_markers)
    if days:
        rebuilt_rows = _rebuild_fact_rows(
            fact,
            filter_by_dates(listens, stale_markers),
            warehouse.dimensions(),
            stale_markers,
        )
        fact.replace(with_event_date(rebuilt_rows), days, rebalance=False)
        marker_table.replace(marker_table.read().limit(0))
    return days


def find_ambiguous_location_days(listens: DataFrame, locations: DataFrame) -> DataFrame:
    """Find the days on which a listen joins to one of `locations` despite coming from a different location.

    This requires a listen whose state is literally 'NA', the default for unmatched states, so usually no listens are read.
    """
    dim_join = DIMENSION_JOINS[DIM_LOCATION]
    unmatched_locations = locations.filter(F.col("state_code") == NOT_AVAILABLE)
    ambiguous_listens = select_join_keys(listens).filter(
        (F.col("state") == NOT_AVAILABLE) & F.lit(not unmatched_locations.isEmpty())
    )
    return dim_join.join(
        ambiguous_listens, dim_join.candidates(unmatched_locations), "left_semi"
    )


def _to_stale_markers(rows: DataFrame) -> DataFrame:
    """Select each row's date and slot. A null slot marks the whole day as stale."""
    return rows.select(
        EVENT_DATE,
        SLOT if SLOT in rows.columns else F.lit(None).cast("int").alias(SLOT),
    )


def _rebuild_fact_rows(
    fact: Table, listens: DataFrame, dimensions: Dimensions, stale_markers: DataFrame
) -> DataFrame:
    """Return the replacement fact rows for the stale days. `listens` must contain all listens for those days."""
    days_to_patch = _find_days_to_patch(fact, stale_markers)
    if not days_to_patch:
        return build_fact(listens, dimensions)
    is_patched = fact.partition_value().isin(days_to_patch)
    stale_slots = SlotBitmap(stale_markers.filter(is_patched))
    rebuilt_rows = build_fact(
        stale_slots.flag(listens, "ts", "is_stale").filter(
            F.col("is_stale") | ~is_patched
        ),
        dimensions,
    )
    unchanged_rows = stale_slots.flag(
        fact.read(days_to_patch), "ts", "is_stale"
    ).filter(~F.col("is_stale"))
    return rebuilt_rows.unionByName(unchanged_rows.select(*rebuilt_rows.columns))


def _find_days_to_patch(fact: Table, stale_markers: DataFrame) -> list[str]:
    """Return the partially stale days that have fewer than half as many stale slots as rows and need no compaction."""
    marker_stats = stale_markers.groupBy(EVENT_DATE).agg(
        F.count("*").alias("slots"), F.bool_and(all_not_null(SLOT)).alias("is_partial")
    )
    partially_stale = marker_stats.filter("is_partial")
    stored_rows = fact.read_like(
        stale_markers, fact.partitions_in(partially_stale)
    ).select(EVENT_DATE, F.input_file_name().alias("file"))
    partition_sizes = stored_rows.groupBy(EVENT_DATE).agg(
        F.count("*").alias("rows"), F.count_distinct("file").alias("files")
    )
    is_compact = F.col("files") < _SPARE_FILES + F.col("rows") / _ROWS_PER_FILE
    return fact.partitions_in(
        partially_stale.join(partition_sizes, EVENT_DATE).filter(
            (2 * F.col("slots") < F.col("rows")) & is_compact
        )
    )


def _update_hourly_runs(
    dim_users: Table, listens: DataFrame, batch: DataFrame
) -> DataFrame:
    """Update the stored hourly runs, and return all runs for the users in the batch."""
    runs_table = get_runs_table(dim_users)
    user_ids = _get_batch_user_ids(batch)
    if runs_table.folders():
        valid_batch = with_event_date(batch.filter(all_not_null("ts", "user_id")))
        days = runs_table.partitions_in(valid_batch)
        updated_runs = build_hourly_runs(
            salted_join(
                filter_by_dates(listens, valid_batch),
                user_ids,
                ["user_id"],
                "left_semi",
            )
        )
        runs_table.replace(
            skew_join(
                runs_table.read(days), user_ids, ["user_id"], "left_anti"
            ).unionByName(updated_runs),
            days,
        )
    else:
        runs_table.replace(build_hourly_runs(listens))
    return skew_join(runs_table.read(), user_ids, ["user_id"], "left_semi")


def _get_batch_user_ids(batch: DataFrame) -> DataFrame:
    return batch.filter(all_not_null("ts", "user_id")).select("user_id").distinct()


def _find_changed_user_days(
    runs: DataFrame, old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the (user, day) pairs whose listens resolve to different user keys in the old and new histories."""
    dim_join = DIMENSION_JOINS[DIM_USERS]
    signed_versions = union_all(
        dim_join.candidates(df).withColumn("sign", F.lit(sign))
        for df, sign in ((old_versions, -1), (new_versions, 1))
    )
    active_days = runs.select(*_USER_DAY).distinct()
    net_changes = (
        dim_join.join(active_days, signed_versions)
        .groupBy(*_USER_DAY, dim_join.key)
        .agg(F.sum("sign").alias("change"))
    )
    return net_changes.filter(F.col("change") != 0).select(*_USER_DAY).distinct()
