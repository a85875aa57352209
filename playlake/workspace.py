"""Materialize intermediate results to shared cluster storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlake.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlake-"))
    return sc.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Return a name that is unique across runs and valid for a directory or catalog schema."""
    return f"{label}_{uuid.uuid4().hex}"


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/playlake/{make_unique_name(label)}"


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute `rows` once, write the result to the shared directory and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    return _write_and_read(rows, make_temp_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics in the same write, for loop control in iterative jobs."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


class Scratch(Folder):
    """A temporary directory in shared storage, and the only place where the library deletes data.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, make_temp_path(spark, label))

    def materialize(self, rows: DataFrame) -> DataFrame:
        return _write_and_read(rows, f"{self.path}/{make_unique_name('step')}")

    def remove(self, path: str) -> None:
        """Recursively delete this directory or a subdirectory. Raise `ValueError` for any other path."""
        if not f"{path}/".startswith(f"{self.path}/") or ".." in path.removeprefix(
            self.path
        ):
            raise ValueError(f"{path} is not inside {self.path}")
        self._fs.delete(self._path_class(path), True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove(self.path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
