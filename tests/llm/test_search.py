import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from playlake.llm import queries, sql
from playlake.llm.search import route_to_tiles, top_k
from tests.compare import assert_matches_sql, assert_rows_equal


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.selectExpr(
        "*", "'extra' AS score", "'extra' AS cell", "'extra' AS query_id"
    )


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_routing_limits_replication_of_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    rows = list(
        enumerate(
            (centroids[rng.integers(12, size=3000)] + rng.normal(0, 1, (3000, 8)))
            .astype(int)
            .tolist()
        )
    )
    query_rows = rows[::20]
    options = {"max_pivots": 1024, "query_group_size": 10, "row_group_size": 500}
    assert_rows_equal(
        top_k(
            make_vectors_df(spark, query_rows),
            make_vectors_df(spark, rows),
            5,
            **options
        ),
        brute_force_top_k(query_rows, rows, 5),
    )
    _, replicas_df = route_to_tiles(
        make_vectors_df(spark, query_rows), make_vectors_df(spark, rows), 6, **options
    )
    assert replicas_df.count() < len(rows) * (len(query_rows) / 10) / 3


def test_handles_ties_unequal_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.integers(-2, 3, (400, 3)) * rng.integers(1, 4, (400, 1))).tolist()
        + [[6, 6, 6]] * 200
        + [[0, 0, 0]]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    result_df = top_k(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        7,
        query_group_size=16,
        row_group_size=64,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::10], rows, 7))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 3, 2]),
        (3, [2**30 + 3, 1]),
        (4, []),
        (5, [1]),
        (6, [0, 1, 5]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9]), (5, [1]), (5, [0])],
    )
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_tables_return_no_rows(spark):
    assert (
        top_k(
            make_vectors_df(spark, [(1, [1])]), make_vectors_df(spark, []), 3
        ).collect()
        == []
    )
    assert (
        top_k(
            make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1])]), 3
        ).collect()
        == []
    )


def test_job_rounds_down_and_skips_non_finite_embeddings(spark, tmp_path):
    embeddings = [
        [-0.01, 1.0],
        [0.5, 0.5],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [None, 1.0],
        None,
    ]
    table = pa.table(
        {
            "vec_id": [0, 1, 20, 3, 4, 40],
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_rows_equal(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, -32 + 64 * 32)]
    )


def test_job_matches_sql(spark, odd_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, odd_dir), sql.NEAREST_EMBEDDINGS_SQL, odd_dir
    )
