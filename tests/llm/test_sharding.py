import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlake.llm import queries
from playlake.llm.sharding import assign_shards, shard_documents, write_shards
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, get_executed_plan, random_text


def collect_ordered_shards(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def boundary_errors(shards, num_shards):
    sizes = [sum(row.size for row in shards[shard]) for shard in range(num_shards)]
    return [
        abs(cumulative_size - (shard + 1) * sum(sizes) / num_shards)
        for shard, cumulative_size in enumerate(accumulate(sizes))
    ]


def test_balances_skewed_keys_within_tolerance_in_one_shuffle(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 1000).otherwise(
        F.pow(1.001, F.col("id")).cast("long")
    )
    input_df = spark.range(30_000).withColumns(
        {"key": skewed_key, "size": F.col("id") % 7 + 1, "slot": F.lit("old")}
    )
    sharded_df = assign_shards(input_df, 5, F.col("key"), F.col("id"), F.col("size"))
    assert get_executed_plan(sharded_df).count("Exchange") == 1

    shards = collect_ordered_shards(sharded_df.collect())
    keys = [(row.key, row.id) for shard in range(5) for row in shards[shard]]
    assert len(keys) == 30_000 and keys == sorted(keys)
    assert max(boundary_errors(shards, 5)) <= 0.001 * 120_000 / 5


def test_writes_all_edge_case_rows(spark, tmp_path):
    long_text = random_text(random.Random(1), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "é"),
    ]
    written_rows = write_shards(
        shard_documents(documents(spark, rows), 24), str(tmp_path / "shards")
    ).collect()
    expected = [(doc_id, text, len((text or "").encode()) + 8) for doc_id, text in rows]
    assert_rows_equal(
        [(row.doc_id, row.text, row.size) for row in written_rows], expected
    )
    for shard, shard_rows in collect_ordered_shards(written_rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert 0 <= shard < 24 and {row.source for row in shard_rows} == {"extra"}
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(shard_rows)))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            shard_documents(documents(spark, []), 3), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_job_balances_bytes_and_colocates_duplicates(spark, odd_dir):
    sharded_rows = queries.document_shards(spark, odd_dir).collect()
    encoded_texts = {
        doc_id: (text or "").encode()
        for doc_id, text in fetch_rows(odd_dir, "SELECT doc_id, text FROM documents")
    }
    expected = [
        (doc_id, len(encoded) + 8, zlib.crc32(encoded), "bytes", None)
        for doc_id, encoded in encoded_texts.items()
    ]
    assert_rows_equal([(*row[:4], row.grown_shard) for row in sharded_rows], expected)
    assert (
        max(boundary_errors(collect_ordered_shards(sharded_rows), 24))
        <= max(row.size for row in sharded_rows) / 2
    )
    assert len({(encoded_texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(encoded_texts.values())
    )
