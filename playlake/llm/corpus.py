"""Schemas and readers for the text corpus tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playlake.sources.dataset import Dataset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


class Corpus(Dataset):
    """A dataset directory containing any of the tables defined in `SCHEMAS`."""

    def table(self, name: str) -> DataFrame:
        return self.read(name, StructType.fromDDL(SCHEMAS[name]))

    @property
    def documents(self) -> DataFrame:
        return self.table("documents")
