"""CSV export of the wide view, for dashboards that cannot query the warehouse directly."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.plans.facts import pack_keys, unpack_keys
from playlake.plans.warehouse import Warehouse
from playlake.plans.wide import WIDE_STREAMS
from playlake.sources.table import Table
from playlake.workspace import make_unique_name

PLAY_DATE = "play_date"

# Nulls are written as empty fields and empty strings as "". Quotes are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, so each one is read by a single task.
_ROWS_PER_FILE = 500_000
_NAME_COLUMNS = ("first_name", "last_name", "artist_name", "song_name", "city", "state")


def extract_dashboard(spark: SparkSession, warehouse_path: str, path: str) -> DataFrame:
    """Export the latest wide view under `path` as CSV files partitioned by day, and return their manifest.

    The manifest table, `<path>/manifest`, lists each day's `folder` with statistics computed by reading the files
    back. It is replaced atomically, and only if the exported row count matches the view's.
    """
    view = (
        Warehouse.open(spark, warehouse_path)
        .read(WIDE_STREAMS)
        .withColumn(PLAY_DATE, F.to_date("ts"))
    )
    folder = f"{path}/{make_unique_name('files')}"
    # Count rows during the write to avoid running the view's joins twice.
    observation = Observation()
    by_day = unpack_keys(pack_keys(view).hint("rebalance", PLAY_DATE)).observe(
        observation, F.count("*").alias("rows")
    )
    writer = by_day.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS)
    writer.partitionBy(PLAY_DATE).csv(folder)

    def validate_row_count(daily_stats: DataFrame) -> None:
        written = daily_stats.agg(F.zeroifnull(F.sum("row_count"))).first()[0]
        expected = observation.get["rows"]
        if written != expected:
            raise RuntimeError(
                f"The files in {folder} have {written} rows, and the view has {expected}"
            )

    partition_path = F.concat(
        F.lit(f"{folder}/{PLAY_DATE}="), F.col(PLAY_DATE).cast("string")
    )
    manifest = Table(spark, f"{path}/manifest")
    manifest.replace(
        _compute_daily_stats(read_extract(spark, folder, view.schema)).withColumn(
            "folder", partition_path
        ),
        check=validate_row_count,
    )
    return manifest.read()


def read_extract(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an extract's CSV files. Spark only distinguishes null from "" if `nullValue` never occurs in the data."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=make_unique_name("null"), **_CSV_OPTIONS)
        .csv(folder)
    )


def _compute_daily_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(PLAY_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum(sum(F.isnull(name).cast("int") for name in rows.columns)).alias(
            "null_values"
        ),
        F.sum(sum(F.zeroifnull(F.length(name)) for name in _NAME_COLUMNS)).alias(
            "text_length"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
