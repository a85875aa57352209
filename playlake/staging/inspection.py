"""Preview and profile lake data with Spark SQL."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import union_with_label
from playlake.operators.ranking import top
from playlake.schemas import TOPICS
from playlake.session import run_concurrently
from playlake.sources.lake import DATE_PARTS, Lake

_PREVIEW_ORDER = ("ts", "session_id", "item_in_session", "user_id")

# All lakes share the view names, so one preview must resolve its queries before another replaces the views.
_VIEWS_LOCK = Lock()


def register_view(lake: Lake, topic: str) -> str:
    """Register a topic as the temporary view `lake_<topic>` and return the view name."""
    view = f"lake_{topic}"
    lake.read(topic).createOrReplaceTempView(view)
    return view


def preview(
    lake: Lake, rows: int = 20, report: Callable[[str], None] = print
) -> DataFrame:
    """Return each topic's earliest rows with partition columns and total row count. Pass each schema to `report`."""
    with _VIEWS_LOCK:
        views = run_concurrently(
            lake.spark, lambda topic: register_view(lake, topic), TOPICS
        )
        previews = {}
        for topic, view in zip(TOPICS, views):
            report(f"{view}\n{lake.spark.table(view).schema.treeString()}")
            events = lake.spark.sql(
                f"SELECT {', '.join([*_PREVIEW_ORDER, *DATE_PARTS])} FROM {view}"
            )
            total_rows = lake.spark.sql(f"SELECT count(*) FROM {view}").scalar()
            earliest_events = top(
                events, [F.asc_nulls_last(name) for name in _PREVIEW_ORDER], rows
            )
            previews[topic] = earliest_events.select(
                "position", *events.columns, total_rows.alias("total_rows")
            )
    return union_with_label(previews, "topic")


def summarize_partitions(events: DataFrame, partition_by: list[str]) -> DataFrame:
    """Return the row count, distinct user count and timestamp range of each partition."""
    return events.groupBy(*partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
