"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output; `sf_dir` is the corpus directory.
All stages except the last preserve the input columns. Rows with a null `doc_id` are dropped by the first stage that
reads them, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.corpus import Corpus
from playlake.llm.decontamination import find_contamination
from playlake.llm.frames import store
from playlake.llm.jaccard import jaccard_join
from playlake.llm.queries import build_packing_plan, predict_languages
from playlake.llm.repeats import without_repeats

MIN_LANGUAGE_SCORE = 0.5


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or have a language score below `MIN_LANGUAGE_SCORE`."""
    return _exclude_documents(
        docs, predict_languages(docs).filter(F.col("score") < MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of exact and near duplicates, then deduplicate by `doc_id`."""
    duplicates = jaccard_join(docs).filter(F.col("doc_id") != F.col("component_id"))
    return _exclude_documents(docs, duplicates).dropDuplicates(["doc_id"])


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 200-byte passages that occur more than once, and drop any documents left empty."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return _exclude_documents(
        docs, find_contamination(docs, Corpus(spark, sf_dir).table("benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialized so Spark can broadcast a small set and avoid shuffling the text."""
    rejected = store(rejected.select("doc_id").distinct())
    return docs.filter(docs["doc_id"].isNotNull()).join(
        rejected, docs["doc_id"] == rejected["doc_id"], "anti"
    )
