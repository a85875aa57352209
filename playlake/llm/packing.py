"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    ranges,
    offsets_to_row_indices,
)
from playlake.llm.bins import best_fit_decreasing, consolidate_bins
from playlake.llm.frames import (
    map_batches,
    prepare_workers,
    store_with_metrics,
    select_texts,
)
from playlake.llm.tokens import DocumentTokenizer


def chunk_documents(
    documents: DataFrame, tokenizer: DocumentTokenizer, sequence_length: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of `sequence_length` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields one chunk containing the end token. Duplicate
    rows are each chunked, rows with a null `doc_id` are dropped, and other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // sequence_length)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_indices = ranges(0, chunk_counts)
        chunk_offsets = np.append(
            offsets[doc_indices] + chunk_indices * sequence_length, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * sequence_length,
            "length": np.diff(chunk_offsets),
            "ids": pack_bytes(token_ids, 4 * chunk_offsets),
        }

    return map_batches(
        select_texts(documents),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, sequence_length: int, group_size: int = 20_000
) -> DataFrame:
    """Bin-pack chunks into sequences of `sequence_length` tokens, assigning each a `sequence_id` and `offset`.

    `chunks` must have `doc_id`, `piece` and `length`. Other columns pass through, and existing `sequence_id` and
    `offset` columns are replaced. Chunks are hash-partitioned into groups of about `group_size`. Each group has the
    length distribution of the whole corpus, so packing it independently costs about one partially filled sequence.
    Length ties are broken by `doc_id` and `piece`. Raises ValueError if a length is null, negative or greater than
    `sequence_length`. Empty input returns no rows.
    """
    prepare_workers(chunks.sparkSession)
    has_valid_length = F.col("length").between(0, sequence_length)
    chunks, metrics = store_with_metrics(
        chunks.drop("sequence_id", "offset"),
        rows=F.count("*"),
        fitting=F.count_if(has_valid_length),
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(
            f"{metrics['rows'] - metrics['fitting']} pieces have no length between 0 and {sequence_length}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_numpy()
        sizes = lengths.tolist()
        bins = consolidate_bins(
            best_fit_decreasing(sizes, sequence_length), sizes, sequence_length
        )

        order = np.concatenate(bins)
        bin_offsets = lengths_to_offsets([len(items) for items in bins])
        bin_indices = offsets_to_row_indices(bin_offsets)
        token_offsets = lengths_to_offsets(lengths[order])
        packed = group.take(order).drop_columns("sequence_id")
        packed = packed.append_column(
            "sequence_id", pa.array(group["sequence_id"][0].as_py() + bin_indices)
        )
        return packed.append_column(
            "offset",
            pa.array(token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]]),
        )

    n_groups = max(math.ceil(metrics["rows"] / group_size), 1)
    base_sequence_id = F.shiftleft(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)), 32
    )
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.withColumn("sequence_id", base_sequence_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus chunk `doc_ids` and `offsets` for the attention mask."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
