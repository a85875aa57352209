import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from playlake.llm.corpus import SCHEMAS
from playlake.llm.frames import store
from tests.llm.corpora import CLASHING_COLUMNS, random_text


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    original, passage, benchmark_text, prefix, suffix = (
        random_text(rng, count, "abcdef") for count in (100, 60, 20, 70, 70)
    )
    clean_texts = {
        doc_id: random_text(rng, 50, "abcdef") for doc_id in range(20, 40)
    } | {19: random_text(rng, 20_000, "abcdef")}
    texts = {
        1: None,
        2: "",
        3: "12 34",
        4: original,
        5: original,
        6: f"{original} fade",
        7: f"{prefix}.{passage}",
    }
    texts |= {
        8: f"{passage},{suffix}",
        9: passage,
        10: f"{random_text(rng, 80, 'abcdef')} {benchmark_text}",
        None: "a bad face",
    } | clean_texts
    rows = [
        (doc_id, text, None if doc_id == 20 else "aa", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    extra_columns = [
        f"'extra' AS {name}"
        for name in (*CLASHING_COLUMNS, "component_id", "lang_pred")
        if name != "source"
    ]
    docs_df = input_df = spark.createDataFrame(
        [*rows, rows[-2]], SCHEMAS["documents"]
    ).selectExpr("*", *extra_columns)

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1, 2, 3, None}, {5, 6}, {9}, {10}]
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    expected_texts = {4: original, 7: f"{prefix}.", 8: f",{suffix}"} | clean_texts
    actual = docs_df.select("doc_id", "text", "n_chars").collect()
    assert sorted(actual) == sorted(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    } == remaining_ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
