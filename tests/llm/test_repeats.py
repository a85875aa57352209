import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from playlake.llm import queries, repeats
from playlake.llm.repeats import find_repeats, without_repeats
from playlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, random_text


def brute_force_repeated_spans(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        encoded[pos : pos + length]
        for encoded in encoded_texts
        for pos in range(len(encoded) - length + 1)
    )
    for (doc_id, _), encoded in zip(rows, encoded_texts):
        mask = bytearray(len(encoded))
        for pos in range(len(encoded) - length + 1):
            if ngram_counts[encoded[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(encoded), spans, bytes(
            byte for byte, is_repeated in zip(encoded, mask) if not is_repeated
        )


def found(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
@example([1] * 300, 1)
@example(random.Random(0).choices(range(1, 5), k=700), 2)
@settings(deadline=None, database=None)
def test_suffix_array_and_lcp_match_brute_force(symbols, repetitions):
    text = [*symbols * repetitions, 0]
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    if symbols:
        predecessors, lcp = compute_permuted_lcp(np.array(text), suffix_array)
        assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
        assert lcp.tolist() == [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in enumerate(predecessors)
        ]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    rng = random.Random(2)
    exact_text, short_text, split_text, inner_text, long_text, duplicate_text = (
        random_text(rng, count) for count in (60, 60, 60, 50, 40_000, 50)
    )
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"<{exact_text[:200]}>",
        f"({exact_text[:200]})",
        f"<{short_text[:199]}>",
        f"({short_text[:199]})",
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        f"1{inner_text}2{inner_text}3",
        "z" * 200,
        "y" * 201,
        "ab" * 3000,
    ]
    texts += [
        long_text,
        f"#{long_text[-230:]}",
        f"{long_text[70_000:70_300]}{long_text[500:900]}",
        f"é{inner_text[::-1]}ü",
        f"©{inner_text[::-1]}ä",
    ]
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, f"={exact_text[:250]}"),
    ]
    assert_rows_equal(
        found(find_repeats(documents(spark, [*rows, (None, short_text)]))),
        brute_force_repeated_spans(rows, 200),
    )


@pytest.mark.parametrize("length", [1, 12])
def test_finds_repeats_within_periodic_texts(spark, length):
    rng = random.Random(length)
    periods = [random_text(rng, 9)[: rng.randint(1, 14)] for _ in range(600)]
    periodic_runs = [(period * 30)[: rng.randint(10, 30)] for period in periods]
    rows = list(
        enumerate(
            f"{random_text(rng, 1)}{run}{random_text(rng, 1)}" for run in periodic_runs
        )
    )
    assert_rows_equal(
        found(find_repeats(documents(spark, rows), length)),
        brute_force_repeated_spans(rows, length),
    )


def test_frequent_line_falls_back_to_longer_anchors(spark, monkeypatch):
    rng = random.Random(3)
    line = random_text(rng, 10)[:23]
    passage = random_text(rng, 12)
    texts = [
        f"{random_text(rng, 5, 'ab')}{line}{random_text(rng, 5, 'ab')}"
        for _ in range(150)
    ]
    texts += [
        f"{random_text(rng, 4)}{passage}{random_text(rng, 4)}" for _ in range(50)
    ] + [passage] * 100
    rows = list(enumerate(texts))
    anchor_lengths = []
    original_fn = repeats._repeated_ranges
    monkeypatch.setattr(
        repeats,
        "_repeated_ranges",
        lambda *args: anchor_lengths.append(args[2][0]) or original_fn(*args),
    )

    assert_rows_equal(
        found(find_repeats(documents(spark, rows), 24, shard_bytes=100)),
        brute_force_repeated_spans(rows, 24),
    )
    assert anchor_lengths == [8, 22, 24]


def test_removing_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = random_text(random.Random(4), 50)
    input_df = documents(
        spark,
        [
            (1, f"aé{passage}üb"),
            (2, f"c©{passage}äd"),
            (3, f" {passage}\n"),
            (4, None),
            (5, "�"),
        ],
    )
    deduplicated_df = without_repeats(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduplicated_df.filter("spans = 'extra'").select("doc_id", "text"),
        [(1, "ab"), (2, "cd"), (4, None), (5, "�")],
    )


def test_accepts_empty_table_and_rejects_zero_length(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one byte"):
        find_repeats(documents(spark, []), 0)


def test_job_matches_brute_force(spark, tiny_dir):
    expected = brute_force_repeated_spans(
        fetch_rows(tiny_dir, "SELECT doc_id, text FROM documents"), 200
    )
    assert_rows_equal(
        queries.repeated_passages(spark, tiny_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, n_bytes, spans, retained in expected
        ],
    )
