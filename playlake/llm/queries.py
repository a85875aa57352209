"""Jobs that run the corpus operators on a directory of tables with production settings.

These jobs report sizes and checksums for texts, token IDs and files; the underlying operators return the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import language, packing, sharding, token_files, toxicity
from playlake.llm.corpus import Corpus
from playlake.llm.decontamination import flag_contamination
from playlake.llm.jaccard import jaccard_join
from playlake.llm.lattice import Vocabulary
from playlake.llm.main_text import extract_main_text
from playlake.llm.repeats import find_repeats
from playlake.llm.search import top_k
from playlake.llm.tokens import DocumentTokenizer, get_tokenizer_path
from playlake.workspace import make_temp_path

SEQUENCE_LENGTH = 2048
SHARDS = 24


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 25% of documents for evaluation."""
    corpus = Corpus(spark, data_dir)
    is_held_out = _fold_index(4) == 2
    model = toxicity.train(
        corpus.documents, corpus.table("labels").filter(~is_held_out)
    )
    predicted_label = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score(corpus.documents, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages = extract_main_text(Corpus(spark, data_dir).table("pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least 75% of a benchmark item's five-word shingles."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.table("benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(Corpus(spark, data_dir).documents)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and report per-document statistics and checksums."""
    return find_repeats(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return build_packing_plan(Corpus(spark, data_dir).documents, tokenizer_dir)


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to report each document's offset and checksum."""
    tokenizer = DocumentTokenizer(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    path = make_temp_path(spark, "tokens")
    token_files.write_tokens(Corpus(spark, data_dir).documents, tokenizer, path)
    checksums = (
        token_files.read_tokens(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return token_files.with_start_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of each document."""
    return predict_languages(Corpus(spark, data_dir).documents, tokenizer_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, quantizing components in steps of 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    embeddings = Corpus(spark, data_dir).table("embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards balanced by byte size, then read them back to report each document's location."""
    sharded = sharding.shard_documents(Corpus(spark, data_dir).documents, SHARDS)
    return sharding.write_shards(sharded, make_temp_path(spark, "shards")).select(
        "doc_id",
        "size",
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Balancing by bytes shifts every boundary when a shard is added, so no assignment is guaranteed in that case.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language classifier on the `lang` column with a 20% holdout, then predict for all documents."""
    vocabulary = Vocabulary.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    is_held_out = _fold_index(5) == 0
    predictions = language.identify(
        documents, language.train(documents.filter(~is_held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk with its token ID checksum, assigned sequence and offset in that sequence."""
    tokenizer = DocumentTokenizer(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    chunks = packing.chunk_documents(documents, tokenizer, SEQUENCE_LENGTH)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
