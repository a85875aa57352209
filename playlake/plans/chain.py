"""The end-to-end pipeline from raw messages and CSV files to the published star schema."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.warehouse import Warehouse, refresh_warehouse
from playlake.schemas import LISTENS, SONGS, STATE_CODES
from playlake.session import run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.topics import TopicSource
from playlake.staging.lookups import load_song_catalog, load_state_codes
from playlake.staging.tables import Staging, reload_stale_days
from playlake.streaming.ingest import ingest_topics
from playlake.streaming.runner import AVAILABLE_NOW


def run_pipeline(
    spark: SparkSession,
    source: TopicSource,
    song_lines: DataFrame,
    state_lines: DataFrame,
    path: str,
    schema_name: str,
) -> Warehouse:
    """Ingest and stage the listens, load both lookup tables, and refresh the warehouse, all under `path`.

    The catalog schemas are `<schema_name>_staging` and `<schema_name>`. Each stage either resumes from its
    checkpoint or overwrites its output, so the job is safe to rerun after a failure at any stage.
    """
    lake = Lake(spark, f"{path}/lake")
    staging = Staging(spark, f"{path}/staging", f"{schema_name}_staging")
    staging.create([LISTENS])

    def stage_listens() -> None:
        ingest_topics(source, lake, [LISTENS], interval=AVAILABLE_NOW)
        reload_stale_days(lake, staging, LISTENS)

    load_tasks = [
        stage_listens,
        lambda: load_song_catalog(
            song_lines, staging.lookup(SONGS), staging.lookup("rejected_songs")
        ),
        lambda: load_state_codes(state_lines, staging.lookup(STATE_CODES)),
    ]
    run_concurrently(spark, lambda task: task(), load_tasks)
    return refresh_warehouse(spark, staging.path, f"{path}/warehouse", schema_name)
