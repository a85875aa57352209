"""Spark helpers shared by the corpus operators."""

import json
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.workspace import materialize, materialize_with_metrics

# Vectorised code uses many times its input size in memory, so tasks process rows in small batches.
BATCH_BYTES = 2 << 20

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def to_valid_utf8(column_name: str) -> Column:
    """Convert a column to non-null, valid UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def floor_index(boundaries: list, element_type: str, key: Column) -> Column:
    """Binary-search the ascending `boundaries` for the index of the last one <= `key`, or 0 if there is none."""
    bounds = array_literal(boundaries, element_type)
    steps = array_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: i + F.when(F.get(bounds, i + step) <= key, step).otherwise(0),
    )


def to_fraction(share: float) -> Fraction:
    """Convert a threshold to a fraction so that floating-point error cannot exclude a count exactly at it."""
    fraction = Fraction(share).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {share}")
    return fraction


def min_required_count(share: Fraction, size: Column) -> Column:
    """Return the smallest integer count that is at least `share * size`."""
    return F.ceil(size.cast("long") * share.numerator / share.denominator)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import the package from a source checkout, and limit their memory use."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    # Sharing one allocator lets Arrow and numpy reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to batches of about `BATCH_BYTES`. It must return the columns of `schema`, keyed by name."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = math.ceil(len(batch) / max(1, batch.nbytes // BATCH_BYTES))
            for start in range(0, len(batch), chunk_size):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, chunk_size)), arrow_schema
                )
        # The worker outlives the task, so release memory that the executor may need in the meantime.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply `func` as in `map_batches`, with one batch per group. The caller must bound the group size."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )
        if group.nbytes > BATCH_BYTES // 4:
            pa.default_memory_pool().release_unused()
        return result

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def store(rows: DataFrame) -> DataFrame:
    """Write a corpus-sized intermediate result to shared storage, compressed, and clean up its shuffle files."""
    with _override_conf(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows, "corpus")


def store_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Write `rows` as `store` does, collecting aggregate metrics during the same write."""
    with _override_conf(rows.sparkSession, _STORE_SETTINGS):
        return materialize_with_metrics(rows, **aggregates)


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def sample_training_texts(
    examples: DataFrame, bytes_per_label: int, max_labels: int
) -> DataFrame:
    """Sample distinct, untruncated texts per `label` in hash order until their size reaches `bytes_per_label`."""
    spark = examples.sparkSession
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    # Oversample by 2x to allow for duplicates and sampling variance; always keep each label's first text.
    cutoff = F.greatest(
        F.lit(2.0 * bytes_per_label) / (F.sum(F.octet_length("text")) + 1),
        F.min(sample_key),
    )
    cutoffs = dict(
        examples.groupBy("label").agg(cutoff).limit(max_labels + 1).collect()
    )
    if len(cutoffs) > max_labels:
        raise ValueError(f"The examples have more than {max_labels} different labels")
    if not cutoffs:
        return examples.select("label", "text").limit(0)

    cutoff = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[
        F.col("label")
    ]
    candidates = examples.where(sample_key <= cutoff).select("label", "text").distinct()
    window = (
        Window.partitionBy("label")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = candidates.withColumn(
        "before", F.coalesce(F.sum(F.octet_length("text")).over(window), F.lit(0))
    )
    sample = running_totals.where(F.col("before") < bytes_per_label).drop("before")
    return store(sample.repartition(spark.sparkContext.defaultParallelism))
