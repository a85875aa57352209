import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import jaccard, queries, sql
from playlake.llm.arrays import lengths_to_offsets
from playlake.llm.jaccard import jaccard_join
from playlake.llm.sparse import count_overlaps, label_components
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, random_text, words


def brute_force_near_duplicates(rows, threshold_percent=75, width=5):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
                if tokens
            }
        )
    components = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for idx in merged:
                    components[idx] = merged
    component_ids = [min(rows[idx][0] for idx in component) for component in components]
    return [
        (row[0], len(shingles), component_id, degree)
        for row, shingles, component_id, degree in zip(
            rows, shingle_sets, component_ids, degrees
        )
    ]


def apply_random_edits(rng, base_tokens, num_edits):
    tokens = list(base_tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["the", "of", *words(rng, 2)])
    return " ".join(tokens)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(1)
    short_tokens = words(rng, 8)
    long_tokens = words(rng, 30_000)
    chain_tokens = words(rng, 400)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0b TWO\r",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 50,
    ]
    texts += [
        " ".join(short_tokens),
        " ".join(short_tokens[:7]),
        " ".join(short_tokens[:6]),
        "x x x x x",
    ]
    texts += [
        " ".join(long_tokens),
        apply_random_edits(rng, long_tokens, 300),
        apply_random_edits(rng, long_tokens, 3000),
    ]
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(300, -1, -10)
    ]
    rows = [(i - 5, text) for i, text in enumerate(texts)] + [
        (900, "twice the same row")
    ] * 2
    result = jaccard_join(
        documents(spark, [*rows, (None, "One two")]), count_links=True
    ).collect()

    assert_rows_equal(result, brute_force_near_duplicates(rows))
    components = {row.doc_id: row.component_id for row in result}
    assert (components[7], components[8], components[9]) == (7, 7, 9)
    assert components[-4] == -4 and components[len(texts) - 6] == 14


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tile assignments from `jaccard._tiles`, one DataFrame per matrix multiplication."""
    tile_dfs, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args, **kwargs: tile_dfs.append(original_tiles(*args, **kwargs))
        or tile_dfs[-1],
    )
    return tile_dfs


@pytest.mark.parametrize(
    ("percent", "width", "count_links"), [(75, 5, True), (75, 5, False), (85, 2, False)]
)
def test_large_cluster_is_tiled_without_losing_edges(
    spark, tiles, percent, width, count_links
):
    rng = random.Random(percent)
    base_tokens = words(rng, 80)
    passage = random_text(rng, 40)
    texts = [
        apply_random_edits(rng, base_tokens, rng.randint(0, 6)) for _ in range(150)
    ] + [" ".join(base_tokens[:30])] * 100
    texts += [apply_random_edits(rng, text.split(), 1) for text in texts[:60]]
    texts += [f"{random_text(rng, rng.randint(0, 25))} {passage}" for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    result_df = jaccard_join(
        documents(spark, rows),
        percent / 100,
        width,
        tile_size=1500,
        count_links=count_links,
    )
    assert_rows_equal(
        result_df,
        [
            row[: 3 + count_links]
            for row in brute_force_near_duplicates(rows, percent, width)
        ],
    )
    assert len(tiles) == 2 - count_links
    assert all(
        tile_df.groupBy("block", "left", "right").count().agg(F.max("count")).first()[0]
        < 70
        for tile_df in tiles
    )


def test_tiled_row_count_is_linear_in_near_duplicate_cluster_size(spark, tiles):
    base_text = random_text(random.Random(2), 40)
    result_df = jaccard_join(
        documents(spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3000)]),
        tile_size=1000,
    )
    assert_rows_equal(result_df, [(doc_id, 37, 0) for doc_id in range(3000)])
    assert sum(tile_df.count() for tile_df in tiles) < 3 * 3000


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("columns", [20, 30_000])
def test_count_overlaps_matches_pairwise_intersection_sizes(columns):
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique([7, *rng.integers(0, columns, rng.integers(40))]) for _ in range(n)]
        for n in (90, 70)
    )
    overlaps = count_overlaps(
        *[
            (np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))
            for rows in (left, right)
        ]
    )
    assert overlaps.tolist() == [
        [len(np.intersect1d(left_row, right_row)) for right_row in right]
        for left_row in left
    ]


def test_shuffled_path_graph_forms_one_component():
    path = np.random.default_rng(0).permutation(500) + 1
    assert label_components(502, path[:-1], path[1:]).tolist() == [0, *[1] * 500, 501]


def test_job_matches_reference_sql(spark, odd_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, odd_dir), sql.NEAR_DUPLICATES_SQL, odd_dir
    )
