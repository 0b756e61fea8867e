"""Corpus queries over a directory of tables: `query(spark, data_dir) -> DataFrame`."""

import os
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from skytally.llm import (
    bpe,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    substrings,
    topk,
    toxicity,
)
from skytally.operators.lookup import broadcast_if_small
from skytally.runtime import materialize, repartition_if_small

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def build_default_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, weighting sources 5, 2, 1, 5, ... in name order."""

    def assign_weights(sources: list[mixing.Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(docs, assign_weights, volume=1.5, max_epochs=2)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by inner product for every 50th embedding, quantized to 1/256."""
    vector = topk.quantize(col("embedding"), 256).alias("vector")
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", vector
    )
    return topk.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix takes from each document, and its source's target."""
    return build_default_mix(read_documents(spark, data_dir)).usage()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the corpus `held_out` from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = language.train_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the corpus `held_out` from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", _in_fold(0, of=5))
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").max("toxic")
    )
    training_docs = docs.filter("NOT held_out").join(
        broadcast_if_small(materialize(labels.toDF("doc_id", "toxic"))), "doc_id"
    )
    model = toxicity.train_toxicity(materialize(training_docs))
    return model.score(docs).select(
        "doc_id", "held_out", "score", "predicted", "saved_bytes"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence notice with its coverage and span, or nulls if a document has none."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", inline_outer("licenses"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    encoded = bpe.encode_texts(
        read_documents(spark, data_dir), tokenizer, round_trip=True
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and remaining text's digest."""
    deduped = substrings.remove_repeats(read_documents(spark, data_dir))
    text = trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether they alone reject it, and whether it is kept."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.apply_rules(read_documents(spark, data_dir), report=metrics)
    words = col("n_words")
    repeated = col("n_repeat_words")
    failed = (words < quality.MIN_WORDS) | (
        100 * repeated > quality.MAX_REPEAT_PERCENT * words
    )
    return evaluated.select("doc_id", *metrics, failed.alias("base_failed"), "kept")


def _in_fold(fold: int, of: int) -> Column:
    """Flag rows whose id, as a string, has CRC-32 `fold` modulo `of`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
