import random
import re

import pytest

from playlake.llm import decontamination, queries
from playlake.llm.decontamination import (
    find_contamination,
    flag_contamination,
    compute_signatures,
)
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, get_executed_plan, random_text, words


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def brute_force_contamination(rows, items):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        scores = [
            (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
            for item_id, item_shingles in shingled_items
        ]
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= 0.75
        )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_finds_benchmark_items_across_document_sizes(spark, broadcast_bytes):
    rng = random.Random(5)
    items = [(item_id, random_text(rng, rng.randint(14, 60))) for item_id in range(30)]
    prefix_lengths = [0, 10, 300, 20_000]
    texts = [
        f"{random_text(rng, prefix_lengths[item_id % 4])} {text} {random_text(rng, 7)}"
        for item_id, text in items[:12]
    ]
    texts += [
        f"{random_text(rng, 200)} {' '.join(text.split()[: rng.randint(10, 50)])}"
        for _, text in items
    ]
    texts += [
        items[0][1].upper().replace(" ", ",\n"),
        " ".join(text for _, text in items),
    ] + [items[3][1]] * 30
    rows = list(enumerate(texts))
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(matches_df, brute_force_contamination(rows, items))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    tokens = words(random.Random(6), 12)
    items = [
        (1, " ".join(tokens)),
        (1, " ".join(tokens)),
        (2, None),
        (3, "?!"),
        (4, "Yes, indeed"),
        (None, "no id"),
    ]
    rows = [
        (1, " ".join(tokens[:10])),
        (2, " ".join(tokens[:9])),
        (3, None),
        (4, ""),
        *[(5, "yes indeed")] * 2,
    ]
    rows += [(6, "yes indeed it is so"), (None, " ".join(tokens)), (7, "No id.")]
    assert_rows_equal(
        flag_contamination(documents(spark, rows), benchmark(spark, items)),
        [
            (1, True, 1, 0.75),
            *[(doc_id, True, 1, 1.0) for doc_id in (5, 5, 7)],
            *[(doc_id, False, 0, 0.0) for doc_id in (2, 3, 4, 6)],
        ],
    )


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five six")]
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert_rows_equal(
        flag_contamination(documents(spark, rows), benchmark(spark, [])),
        [(1, False, 0, 0.0)],
    )


def test_signature_length_is_fixed_per_size_partition(spark):
    rows = [
        (num_shingles, random_text(random.Random(num_shingles), num_shingles + 4))
        for num_shingles in (90, 100, 5000)
    ]
    signatures = compute_signatures(documents(spark, rows), 5, rate=0.5).collect()
    lengths = [(row.doc_id, row.upper_bound, len(row.signature)) for row in signatures]
    assert_rows_equal(lengths, [(90, 109, 55), (100, 109, 55), (5000, 6019, 3010)])


def test_job_matches_brute_force_without_python_udfs(spark, small_dir, monkeypatch):
    plans, original_store = [], decontamination.store
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: plans.append(get_executed_plan(df)) or original_store(df),
    )
    flagged_df = queries.benchmark_contamination(spark, small_dir)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(flagged_df)]),
    )

    rows = fetch_rows(small_dir, "SELECT doc_id, text FROM documents")
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_contamination(
            rows, fetch_rows(small_dir, "FROM benchmark")
        )
    }
    assert contaminated_ids
    assert_rows_equal(
        flagged_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id in contaminated_ids) for doc_id, _ in rows],
    )
