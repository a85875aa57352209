"""Read and write a tokenized corpus as variable-byte encoded frequency ranks.

Token ids are ranked by corpus frequency, so the 256 most frequent take one byte. The output directory contains:

- `vocabulary`: `rank`, `token_id` and `count` of every id in use.
- `tokens`: `doc_id`, `n_tokens`, and the `control` and `data` bytes of `playlake.llm.varbyte` for each document.
  Documents are sorted by id within and across files.

The bytes are stored in uncompressed Parquet, so any storage that Spark supports can be used, task retries leave
no orphan files, and a single document can be fetched without decoding the others.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.llm import varbyte
from playlake.llm.arrays import lengths_to_offsets, pack_bytes, pack_lists
from playlake.llm.frames import (
    array_literal,
    floor_index,
    map_batches,
    store,
    select_texts,
)
from playlake.llm.tokens import DocumentTokenizer
from playlake.operators.joins import skew_join

_TOKENS_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_VOCABULARY_SCHEMA = "rank long, token_id long, count long"

# Maximum number of output files; beyond this limit, the files grow instead.
_MAX_FILES = 100_000


def write_tokens(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    tokens_per_file: int = 16_000_000,
) -> None:
    """Tokenize the full `text` of every document and write the result to the new directory `path`.

    A null or empty text produces only the end token. Duplicate rows are kept, rows without a `doc_id` are dropped,
    and other columns are ignored. Empty input produces a readable, empty dataset.
    """
    spark = documents.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(batch: pa.RecordBatch) -> dict:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        # Store the token counts for the whole batch in its first row.
        counts = np.bincount(ids)
        return _encode_rows(batch, ids, offsets) | {
            "counts": pack_lists(counts, np.sign(offsets) * len(counts))
        }

    tokenized_df = store(
        map_batches(
            select_texts(documents), tokenize, f"{_TOKENS_SCHEMA}, counts array<long>"
        )
    )
    counts_df = tokenized_df.select(
        F.posexplode("counts").alias("token_id", "count")
    ).filter(F.col("count") > 0)
    # Safe to collect: there is at most one row per token id in the vocabulary.
    vocabulary = (
        counts_df.groupBy(F.col("token_id").cast("long"))
        .sum("count")
        .toDF("token_id", "count")
        .toArrow()
    )
    vocabulary = vocabulary.sort_by(
        [("count", "descending"), ("token_id", "ascending")]
    )
    vocabulary = vocabulary.add_column(0, "rank", pa.array(np.arange(len(vocabulary))))
    spark.createDataFrame(vocabulary, _VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )

    id_to_rank = np.zeros(tokenizer.vocabulary_size, np.uint32)
    id_to_rank[vocabulary["token_id"].to_numpy()] = vocabulary["rank"].to_numpy()

    def map_ids_to_ranks(batch: pa.RecordBatch) -> dict:
        return _encode_rows(
            batch,
            id_to_rank.take(_values(batch)),
            lengths_to_offsets(batch["n_tokens"].to_numpy()),
        )

    n_files = min(
        max(math.ceil(vocabulary["count"].to_numpy().sum() / tokens_per_file), 1),
        _MAX_FILES,
    )
    quantiles = F.percentile_approx(
        "doc_id",
        array_literal([i / n_files for i in range(n_files)], "double"),
        20 * n_files,
    )
    file_no = floor_index(
        tokenized_df.agg(quantiles).first()[0] or [], "long", F.col("doc_id")
    )
    ranked_df = map_batches(
        tokenized_df.drop("counts"), map_ids_to_ranks, _TOKENS_SCHEMA
    ).withColumn("file_no", file_no)
    sorted_df = (
        ranked_df.repartitionById(n_files, "file_no")
        .drop("file_no")
        .sortWithinPartitions("doc_id", "data")
    )
    sorted_df.write.parquet(f"{path}/tokens", compression="none")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a tokenized corpus, returning each document's `doc_id`, `n_tokens`, `ids` and `place` (file and row index).

    `ids` holds the original token ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").toArrow()
    )
    rank_to_id = vocabulary.sort_by("rank")["token_id"].to_numpy().astype("<u4")

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = pack_bytes(
            rank_to_id.take(_values(batch)),
            4 * lengths_to_offsets(batch["n_tokens"].to_numpy()),
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": batch["n_tokens"],
            "ids": ids,
            "place": batch["place"],
        }

    location = F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    encoded_df = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .withColumn("place", location)
    )
    return map_batches(
        encoded_df,
        decode_batch,
        "doc_id long, n_tokens long, ids binary, place struct<file: string, row: long>",
    )


def with_start_offsets(documents: DataFrame) -> DataFrame:
    """Add `start`, each document's global token offset, to the unfiltered output of `read_tokens`.

    This materialises and shuffles the rows, so drop `ids` first unless it is needed.
    """
    documents = store(documents.withColumn("file", F.col("place.file")))
    file_stats_df = documents.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total")
    )
    file_start = F.sum("total").over(Window.orderBy("first_id")) - F.col("total")
    joined_df = skew_join(
        documents,
        file_stats_df.select("file", file_start.alias("before_file")),
        ["file"],
    )
    offset_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("place.row")
    ) - F.col("n_tokens")
    return joined_df.withColumn("start", F.col("before_file") + offset_in_file).drop(
        "file", "before_file"
    )


def _encode_rows(
    batch: pa.RecordBatch, values: np.ndarray, offsets: np.ndarray
) -> dict:
    control, data = varbyte.encode(values, offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "control": control,
        "data": data,
    }


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return varbyte.decode(batch["control"], batch["data"], batch["n_tokens"].to_numpy())
