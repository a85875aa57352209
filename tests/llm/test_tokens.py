import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from playlake.llm import queries, varbyte
from playlake.llm.arrays import WordCache, lengths_to_offsets
from playlake.llm.token_files import read_tokens, with_start_offsets, write_tokens
from playlake.llm.tokens import DocumentTokenizer, get_tokenizer_path
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import documents, random_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "'",
    "a",
    "The",
    "12",
]
FRAGMENTS += [
    ".",
    "é",
    "́",
    "Σ",
    "İ",
    "×",
    ",",
    "!",
    "@",
    "ß",
    "ǅ",
    "мир",
    "日本",
    "😀",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_reference_tokenizer(name):
    doc_tokenizer = DocumentTokenizer(get_tokenizer_path(name), end_id=2)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    for batch in (texts, [""], [" "], texts[::-1]):
        ids, offsets = doc_tokenizer.encode(pa.array(["cut off", *batch])[1:])
        expected = [
            [*encoding.ids, 2]
            for encoding in reference_tokenizer.encode_batch(
                batch, add_special_tokens=False
            )
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_one_and_two_byte_characters_match_reference_tokenizer(name):
    doc_tokenizer = DocumentTokenizer(get_tokenizer_path(name), end_id=2)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    text = "".join(
        f" {char}{char}, Α{char}е.\n{char}" for char in map(chr, range(0x800))
    )
    assert doc_tokenizer.encode(pa.array([text]))[0].tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_rejects_tokenizer_with_cross_word_context(tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="each word on its own"):
        DocumentTokenizer(tmp_path / "prefixed.json", end_id=0)


def test_word_cache_computes_once_and_evicts_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity=4
    )
    for words in ("abab", "bca", "defg", "abg"):
        assert cache(pa.array(list(words))).to_pylist() == list(words)
    assert "".join(cache_misses) == "abcdefgg"


def test_varbyte_layout_and_length_validation():
    control, data = varbyte.encode(
        np.array([1, 0x100, 0x10000, 0x1000000, 0xFF]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0xFF, 0, 0, 0])]
    # The rows below are intentionally corrupted.
    with pytest.raises(ValueError, match="data bytes"):
        varbyte.decode(control, pa.array([data[0].as_py()[:-1]]), np.array([5]))
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, data, np.array([4]))


@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000), max_size=9),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array([len(row) for row in rows])
    assert (
        varbyte.decode(
            *varbyte.encode(values, lengths_to_offsets(counts)), counts
        ).tolist()
        == values.tolist()
    )


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(get_tokenizer_path("byte_bpe_50k.json"), end_id=2)


def expected_stream(rows):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    rows = sorted(rows, key=lambda row: row[0])
    ids = [
        np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]


def test_token_files_round_trip_with_sorted_docs_and_frequency_ranked_ids(
    spark, tmp_path, tokenizer
):
    rng = random.Random(8)
    rows = [
        (rng.randrange(-(10**12), 10**12), random_text(rng, rng.randrange(200)))
        for _ in range(100)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(rng, 30_000)),
    ]
    write_tokens(
        documents(spark, [*rows, (None, "no id")]),
        tokenizer,
        str(tmp_path),
        tokens_per_file=25_000,
    )
    actual = with_start_offsets(read_tokens(spark, str(tmp_path))).collect()
    assert_rows_equal(
        [(row.doc_id, row.start, row.n_tokens, bytes(row.ids)) for row in actual],
        expected_stream(rows),
    )

    tables = [
        pq.read_table(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(tables) > 3 and pa.concat_tables(tables)["doc_id"].to_pylist() == sorted(
        doc_id for doc_id, _ in rows
    )
    batch = pa.concat_tables(tables).combine_chunks().to_batches()[0]
    token_counts = np.bincount(
        varbyte.decode(batch["control"], batch["data"], batch["n_tokens"].to_numpy())
    ).tolist()
    assert (
        token_counts
        == sorted(token_counts, reverse=True)
        == pq.read_table(tmp_path / "vocabulary")["count"].to_pylist()
    )


def test_empty_table_round_trip(spark, tmp_path, tokenizer):
    write_tokens(documents(spark, []), tokenizer, str(tmp_path))
    assert with_start_offsets(read_tokens(spark, str(tmp_path))).collect() == []


def test_job_matches_reference_tokenizer(spark, odd_dir):
    expected = expected_stream(
        fetch_rows(odd_dir, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(
        queries.token_export(spark, odd_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
