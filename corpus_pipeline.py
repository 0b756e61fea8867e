"""From raw documents to a weighted, deduplicated and tokenised training corpus.

    spark-submit corpus_pipeline.py INPUT OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage but the last preserves its input columns, whatever their names. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from skytally.llm import bpe, quality, simhash, substrings
from skytally.llm.queries import build_default_mix, load_default_tokenizer
from skytally.runtime import build_session, materialize, repartition_if_small


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicates are kept."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word window that also occurs earlier. Drop a row only if no words remain."""
    return _with_char_count(substrings.deduplicate_substrings(docs, window_words=20))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per epoch that samples words from it. Rows with no words are dropped."""
    return _with_char_count(build_default_mix(docs).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`. Null text counts as empty."""
    encoded = bpe.encode_texts(docs, load_default_tokenizer(), round_trip=True)
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return encoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for index, (_, stage) in enumerate(STAGES):
        stage_input = materialize(docs) if index else docs
        docs = stage(spark, repartition_if_small(stage_input, "doc_id"), sf_dir)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
