import math
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlake.llm import queries
from playlake.llm.bins import best_fit_decreasing, consolidate_bins
from playlake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from playlake.llm.tokens import DocumentTokenizer, get_tokenizer_path
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, random_text


def expected_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("word_bpe_49k.json"))
    )
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def collect_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_consolidation_uses_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    consolidated = consolidate_bins(best_fit_decreasing(sizes, 10), sizes, 10)
    assert [sorted(sizes[item] for item in items) for items in consolidated] == [
        [3, 3, 4]
    ] * 2


def test_consolidation_swaps_two_items_for_one():
    sizes = [5, 5, 8, 12, 4]
    assert sorted(map(sorted, consolidate_bins([[0, 1, 2], [3, 4]], sizes, 20))) == [
        [0, 1, 4],
        [2, 3],
    ]


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(deadline=None, database=None)
def test_consolidation_preserves_items_and_reaches_local_optimum(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = consolidate_bins(initial_bins, sizes, 30)
    assert sorted(sum(bins, [])) == list(range(len(sizes))) and len(bins) <= len(
        initial_bins
    )
    loads = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(load) <= 30 for load in loads)

    def get_subset_sums(load):
        return {
            sum(subset) for count in range(3) for subset in combinations(load, count)
        }

    for fuller, emptier in permutations(loads, 2):
        if sum(fuller) > sum(emptier):
            gains = {
                added - removed
                for removed in get_subset_sums(fuller)
                for added in get_subset_sums(emptier)
            }
            assert not any(0 < gain <= 30 - sum(fuller) for gain in gains)


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(get_tokenizer_path("word_bpe_49k.json"), end_id=0)


def test_packs_edge_case_rows_across_multiple_groups(spark, tokenizer):
    rng = random.Random(9)
    rows = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(200)] + [
        (doc_id, "a copy") for doc_id in range(200, 300)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        *[(-3, "twice")] * 2,
        (-4, "a " * 63),
        (-5, "a " * 64),
        (-6, random_text(rng, 9000)),
    ]
    chunks_df = chunk_documents(
        documents(spark, [*rows, (None, "no id")]), tokenizer, 64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'stale' AS offset", "'stale' AS sequence_id"),
        64,
        group_size=200,
    )
    packed_rows = packed_df.collect()
    assert_rows_equal(
        [(*row[:4], bytes(row.ids)) for row in packed_rows], expected_pieces(rows, 64)
    )

    sequences = collect_contiguous_sequences(packed_rows, 64)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3
    assert len(sequences) <= 1.02 * sum(row.length for row in packed_rows) / 64
    expected_ids = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in sequences.items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected_ids


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark, tokenizer):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), tokenizer, 64), 64).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, 65), (2, 0, None), (3, 0, 1)],
                "doc_id long, piece int, length long",
            ),
            64,
        )


def test_job_uses_near_optimal_sequence_count(spark, odd_dir):
    packed_rows = queries.packed_sequences(spark, odd_dir).collect()
    expected = expected_pieces(
        fetch_rows(odd_dir, "SELECT doc_id, text FROM documents"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        len(collect_contiguous_sequences(packed_rows, 2048))
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
