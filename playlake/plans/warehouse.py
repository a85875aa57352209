"""Storage and full refresh of the star schema."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators.joins import fits_broadcast, union_all
from playlake.plans.dimensions import (
    DEFAULT_CALENDAR,
    DIM_USERS,
    Calendar,
    Dimensions,
    build_dimensions,
)
from playlake.plans.facts import (
    DIMENSION_JOINS,
    build_fact,
    build_fact_one_per_listen,
    pack_keys,
)
from playlake.plans.wide import (
    FACT_STREAMS,
    WIDE_STREAMS,
    find_wide_view_hot_keys,
    count_wide_rows,
    build_wide_view_sql,
)
from playlake.session import configure, run_concurrently
from playlake.sources.dataset import Dataset
from playlake.sources.table import (
    EVENT_DATE,
    Table,
    sql_string_literal,
    with_event_date,
)
from playlake.workspace import materialize, make_unique_name

TABLES = (*DIMENSION_JOINS, FACT_STREAMS)

_HOT_KEYS = "hot_keys"
# A join key is salted if it accounts for more than 1 / _VIEW_SLICES of the wide view's rows.
_VIEW_SLICES = 200

# Staging tables and columns required by a refresh.
_SOURCE_COLUMNS = {
    schemas.LISTENS: "ts user_id first_name last_name gender level registration artist song city state lat lon".split(),
    schemas.SONGS: schemas.SONG_SCHEMA.names,
    schemas.STATE_CODES: schemas.STATE_SCHEMA.names,
}


class Warehouse:
    """The six star schema tables stored under `path`, published with the wide view in the catalog schema `schema`.

    Each table is replaced atomically, so a model whose build fails keeps its previous data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = "warehouse"):
        self.spark = configure(spark)
        self.path = path
        self.schema = schema

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open the warehouse at `path` and publish its latest state in a uniquely named catalog schema."""
        warehouse = cls(spark, path, make_unique_name("warehouse"))
        warehouse.publish()
        return warehouse

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            EVENT_DATE if name == FACT_STREAMS else None,
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table or the wide view, publishing the view first if it is missing from the catalog."""
        if name == WIDE_STREAMS:
            if not self.spark.catalog.tableExists(f"{self.schema}.{name}"):
                self.publish()
            return self.spark.table(f"{self.schema}.{name}")
        return self.table(name).read().drop(EVENT_DATE)

    def dimensions(self) -> Dimensions:
        return {name: self.read(name) for name in DIMENSION_JOINS}

    def _large_dimensions(self) -> list[str]:
        return [
            name for name, df in self.dimensions().items() if not fits_broadcast(df)
        ]

    def store_dimensions(self, dimensions: Dimensions) -> None:
        """Overwrite the given dimension tables concurrently."""
        run_concurrently(
            self.spark,
            lambda name: self.table(name).replace(dimensions[name]),
            dimensions,
        )

    def store_fact(self, listens: DataFrame) -> None:
        """Overwrite the fact table, looking up each listen's keys in the stored dimensions."""
        self.table(FACT_STREAMS).replace(
            with_event_date(build_fact(listens, self.dimensions())), rebalance=False
        )

    def store_fact_one_per_listen(self, listens: DataFrame) -> None:
        """Overwrite the fact table with one row per listen. The write is committed only if the row counts match."""

        def check_row_count(written_df: DataFrame) -> None:
            actual = written_df.count()
            expected = listens.count()
            if actual != expected:
                raise RuntimeError(
                    f"The new fact has {actual} rows for {expected} listens"
                )

        fact = build_fact_one_per_listen(listens, self.dimensions())
        self.table(FACT_STREAMS).replace(with_event_date(fact), check=check_row_count)

    def store_hot_keys(self) -> None:
        """Store the skewed join keys that the wide view must salt. Broadcast dimensions need no salting."""
        large_dimensions = self._large_dimensions()
        if large_dimensions:
            dimensions = {name: pack_keys(df) for name, df in self.dimensions().items()}
            hot_keys = find_wide_view_hot_keys(
                pack_keys(self.read(FACT_STREAMS)), dimensions, _VIEW_SLICES
            )
            self.table(_HOT_KEYS).replace(
                hot_keys.filter(F.col("dimension").isin(large_dimensions))
            )

    def publish(self) -> None:
        """Register the current version of each table in the catalog and create the wide view over them."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {sql_string_literal(self.path)}"
        )
        for name in TABLES:
            self.table(name).publish(f"{self.schema}.{name}")
        hot_keys_table = self.table(_HOT_KEYS)
        hot_keys = defaultdict(dict)
        for name, key_hash, num_salts in (
            hot_keys_table.read().collect() if hot_keys_table.exists() else []
        ):
            hot_keys[name][key_hash] = num_salts
        view_sql = build_wide_view_sql(self.schema, hot_keys, self._large_dimensions())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.schema}.{WIDE_STREAMS} AS {view_sql}"
        )

    def summary(self) -> DataFrame:
        """Count the rows, distinct rows and distinct keys (first column) of each published model."""
        tables = {
            name: pack_keys(self.spark.table(f"{self.schema}.{name}").drop(EVENT_DATE))
            for name in TABLES
        }
        counts_by_model = {
            name: df.groupBy(*df.columns).agg(
                F.count("*").alias("row_count"), F.lit(1).alias("distinct_rows")
            )
            for name, df in tables.items()
        }
        counts_by_model[WIDE_STREAMS] = count_wide_rows(
            counts_by_model[FACT_STREAMS], tables
        )

        count_columns = ("row_count", "distinct_rows")
        return union_all(
            counts.agg(
                F.lit(name).alias("model"),
                F.lit("view" if name == WIDE_STREAMS else "table").alias("kind"),
                *[
                    F.zeroifnull(F.sum(column)).alias(column)
                    for column in count_columns
                ],
                F.count_distinct(F.when(F.col("row_count") > 0, counts[0])).alias(
                    "distinct_keys"
                ),
            )
            for name, counts in counts_by_model.items()
        )


def refresh_warehouse(
    spark: SparkSession,
    staging_path: str,
    warehouse_path: str,
    schema: str = "warehouse",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Warehouse:
    """Rebuild and publish the whole star schema. Safe to rerun after an interruption at any point.

    Raises MissingSource before anything is written if a staging table or column is missing.
    """
    staging = Dataset(spark, staging_path)
    for name, columns in _SOURCE_COLUMNS.items():
        staging.require(name, columns)

    listens = staging.listens
    warehouse = Warehouse(spark, warehouse_path, schema)
    invalidate_hourly_runs(warehouse.table(DIM_USERS))
    warehouse.store_dimensions(
        build_dimensions(listens, staging.songs, staging.state_codes, calendar)
    )
    warehouse.store_fact(listens)
    warehouse.store_hot_keys()
    warehouse.publish()
    return warehouse


def get_runs_table(dim_users: Table) -> Table:
    """Return the table of hourly runs used for incremental merges into the user dimension."""
    return Table(dim_users.spark, f"{dim_users.path}_runs", EVENT_DATE)


def invalidate_hourly_runs(dim_users: Table) -> None:
    """Truncate the hourly runs table so that the next merge recomputes it."""
    runs_table = get_runs_table(dim_users)
    if runs_table.folders():
        runs_table.replace(runs_table.read([]))


def materialize_dimensions(dataset: Dataset) -> Dimensions:
    """Build and materialize a dataset's five dimensions, for jobs that read them more than once."""
    dimensions = build_dimensions(dataset.listens, dataset.songs, dataset.state_codes)
    return dict(
        zip(
            dimensions,
            run_concurrently(dataset.spark, materialize, dimensions.values()),
        )
    )
