"""Read the service's tables by name from a dataset directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.session import configure
from playlake.sources.files import Folder
from playlake.sources.table import Table


class MissingSourceError(LookupError):
    """Raised when a required table or column is missing."""


class Dataset:
    """A directory of tables: an export, the staging area or the lake.

    Each table is Parquet at `<name>.parquet` or `<name>`, or a stored `Table`. Opening a dataset applies the
    library's session settings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, path)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with an explicit schema, avoiding schema inference from file footers."""
        return self._open(name, schema).select(*schema.names)

    def require(self, name: str, columns: list[str]) -> None:
        """Raise `MissingSourceError` if the table lacks any of `columns`; `read` would fill them with nulls."""
        try:
            stored_columns = self._open(name, None).columns
        except AnalysisException as error:
            # An empty partitioned table has no files to infer a schema from, so treat it as valid.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        missing = [column for column in columns if column not in stored_columns]
        if missing:
            raise MissingSourceError(
                f"Table {name} in {self._folder.path} has no column {', '.join(missing)}"
            )

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if self._folder.exists(f"{name}.parquet"):
            return reader.parquet(f"{self._folder.path}/{name}.parquet")
        if not self._folder.exists(name):
            raise MissingSourceError(f"There is no table {name} in {self._folder.path}")
        table = Table(self.spark, f"{self._folder.path}/{name}")
        if table.exists():
            return table.read()
        if table.superseded_folders():
            raise MissingSourceError(
                f"The first load of table {name} in {self._folder.path} did not finish"
            )
        return reader.parquet(table.path)

    def events(self, topic: str) -> DataFrame:
        """Read a topic's decoded events."""
        return self.read(topic, schemas.EVENT_SCHEMAS[topic])

    def messages(self, topic: str) -> DataFrame:
        """Read a topic's archived raw messages."""
        return self.read(schemas.MESSAGE_TABLES[topic], schemas.MESSAGE_SCHEMA)

    @property
    def events_by_topic(self) -> dict[str, DataFrame]:
        return {topic: self.events(topic) for topic in schemas.TOPICS}

    @property
    def messages_by_topic(self) -> dict[str, DataFrame]:
        return {topic: self.messages(topic) for topic in schemas.TOPICS}

    @property
    def listens(self) -> DataFrame:
        return self.events(schemas.LISTENS)

    @property
    def page_views(self) -> DataFrame:
        return self.events(schemas.PAGE_VIEWS)

    @property
    def logins(self) -> DataFrame:
        return self.events(schemas.LOGINS)

    @property
    def songs(self) -> DataFrame:
        return self.read(schemas.SONGS, schemas.SONG_SCHEMA)

    @property
    def state_codes(self) -> DataFrame:
        return self.read(schemas.STATE_CODES, schemas.STATE_SCHEMA)

    @property
    def song_lines(self) -> DataFrame:
        """The incoming version of the song catalogue, as numbered CSV lines."""
        return self.read("song_csv_lines", schemas.LINE_SCHEMA)

    @property
    def state_lines(self) -> DataFrame:
        """The incoming version of the state lookup table, as numbered CSV lines."""
        return self.read("state_csv_lines", schemas.LINE_SCHEMA)
