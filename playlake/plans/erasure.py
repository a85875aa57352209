"""Erasure of closed accounts from every layer: staging, the lake and the star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import salted_join, skew_join, union_all
from playlake.operators.layout import repartition_for_write
from playlake.plans.dimensions import DIM_LOCATION, DIM_USERS, build_dim_location
from playlake.plans.incremental import (
    find_ambiguous_location_days,
    apply_dimension_changes,
)
from playlake.plans.warehouse import Warehouse, invalidate_hourly_runs, get_runs_table
from playlake.plans.wide import FACT_STREAMS, WIDE_STREAMS
from playlake.schemas import LISTENS, STATE_CODES, TOPICS
from playlake.session import run_concurrently
from playlake.sources.files import Folder
from playlake.sources.lake import TableLake
from playlake.sources.table import EVENT_DATE, Table
from playlake.staging.erasure import (
    erase_closed_accounts,
    snapshot_closed_accounts,
    compute_erasure_counts,
)
from playlake.staging.tables import Staging
from playlake.workspace import materialize

_WAREHOUSE_DONE = "warehouse_done"
_REPORT_KEYS = ("layer", "table_name", EVENT_DATE)


def erase_from_all_layers(
    lake: TableLake,
    staging: Staging,
    warehouse: Warehouse,
    ledger_path: str,
    discard: Callable[[str], None],
) -> DataFrame:
    """Delete closed accounts' events, user versions, fact rows and locations, rewriting only the affected days.

    Returns `rows_removed` and `rows_kept` per layer, table and day. Rerun with the same `ledger_path` to resume
    after a failure, and use a new path for each new erasure.

    The job does not delete folders itself. It passes each superseded folder to `discard`, and the erasure is complete
    once those are deleted. Pause other writers while it runs, or their uncommitted folders will be passed as well.
    """
    counts_before = Table(staging.spark, f"{ledger_path}/rows_before")
    if not counts_before.exists():
        counts_before.replace(_count_rows(lake, staging, warehouse, "rows_before"))

    staging_report = erase_closed_accounts(staging, ledger_path)
    accounts = snapshot_closed_accounts(staging, ledger_path).read()
    run_concurrently(
        staging.spark,
        lambda topic: _erase_from_lake(lake, staging, topic, accounts),
        TOPICS,
    )
    ledger = Folder(staging.spark, ledger_path)
    if not ledger.exists(_WAREHOUSE_DONE):
        _erase_from_warehouse(
            warehouse,
            staging,
            accounts,
            staging_report.filter(F.col("topic") == LISTENS),
        )
        ledger.publish_text(_WAREHOUSE_DONE, warehouse.path)

    lake_user_ids = union_all(
        lake.read(topic).select("user_id") for topic in TOPICS
    ).distinct()
    remaining = [lake_user_ids, warehouse.read(DIM_USERS), warehouse.read(WIDE_STREAMS)]
    if not all(df.join(accounts, "user_id", "left_semi").isEmpty() for df in remaining):
        raise RuntimeError("Rows of closed accounts remain; run the erasure again")

    tables = [
        *map(lake.table, TOPICS),
        *map(warehouse.table, (DIM_USERS, DIM_LOCATION, FACT_STREAMS)),
    ]
    for table in (*tables, get_runs_table(warehouse.table(DIM_USERS))):
        for folder in table.superseded_folders():
            discard(folder)

    counts_after = _count_rows(lake, staging, warehouse, "rows_kept")
    counts = skew_join(
        counts_before.read(), counts_after, _REPORT_KEYS, "left", nulls_match=True
    ).fillna(0, "rows_kept")
    return counts.select(
        *_REPORT_KEYS,
        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
        "rows_kept",
    )


def _erase_from_lake(
    lake: TableLake, staging: Staging, topic: str, accounts: DataFrame
) -> None:
    table = lake.table(topic)
    erasure_counts = materialize(
        compute_erasure_counts(table.read(), accounts).filter(F.col("rows_removed") > 0)
    )
    days = table.partitions_in(erasure_counts)
    if days:
        # Decrement the recorded row counts, or an equal number of late events would make a day look unchanged.
        # A rerun may undercount, which only costs an extra reload.
        affected_loads = staging.loaded_days(topic).join(erasure_counts, EVENT_DATE)
        staging.note_loaded(
            topic,
            affected_loads.select(
                EVENT_DATE, F.col("lake_rows") - F.col("rows_removed")
            ),
        )
        retained_rows = salted_join(
            table.read(days), accounts, ["user_id"], "left_anti"
        )
        table.replace(
            repartition_for_write(retained_rows, EVENT_DATE), days, rebalance=False
        )


def _erase_from_warehouse(
    warehouse: Warehouse,
    staging: Staging,
    accounts: DataFrame,
    erasure_counts: DataFrame,
) -> None:
    """Erase the accounts from the warehouse. The fact table has no user ID, so affected days are rebuilt from staging."""
    listens = staging.read(LISTENS)
    users = warehouse.read(DIM_USERS)
    locations = warehouse.read(DIM_LOCATION)
    orphaned_locations = materialize(
        locations.exceptAll(
            build_dim_location(listens, staging.lookup(STATE_CODES).read())
        )
    )
    changed_dims = {}
    if not orphaned_locations.isEmpty():
        changed_dims[DIM_LOCATION] = locations.exceptAll(orphaned_locations)
    if not skew_join(users, accounts, ["user_id"], "left_semi").isEmpty():
        changed_dims[DIM_USERS] = skew_join(users, accounts, ["user_id"], "left_anti")
        invalidate_hourly_runs(warehouse.table(DIM_USERS))

    affected_dfs = [
        erasure_counts.filter(F.col("rows_removed") > 0),
        find_ambiguous_location_days(listens, orphaned_locations),
    ]
    apply_dimension_changes(warehouse, listens, changed_dims, affected_dfs)
    warehouse.publish()


def _count_rows(
    lake: TableLake, staging: Staging, warehouse: Warehouse, count_column: str
) -> DataFrame:
    dates = {
        ("lake", topic): lake.read_dated(topic).select(EVENT_DATE) for topic in TOPICS
    }
    dates |= {
        ("staging", topic): staging.read(topic).select(EVENT_DATE) for topic in TOPICS
    }
    dates["warehouse", DIM_USERS] = warehouse.read(DIM_USERS).select(
        "row_activation_date"
    )
    dates["warehouse", DIM_LOCATION] = warehouse.read(DIM_LOCATION).select(
        F.lit(None).cast("date")
    )
    dates["warehouse", FACT_STREAMS] = (
        warehouse.table(FACT_STREAMS).read().select(EVENT_DATE)
    )
    labeled = union_all(
        df.select(*map(F.lit, labels), "*").toDF(*_REPORT_KEYS)
        for labels, df in dates.items()
    )
    return labeled.groupBy(*_REPORT_KEYS).agg(F.count("*").alias(count_column))
