"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from skytally.llm.queries import load_default_tokenizer
from skytally.runtime import materialize
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def create_corpus_df(spark, rows):
    source = when(col("doc_id") % 2 == 0, "even")
    columns = {
        "lang": lit("en"),
        "source": source,
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(columns)


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(60, 0)
    rows = [
        (1, f"{generate_text(400, 1)} {passage}"),
        (2, f"{passage} {generate_text(400, 2)}"),
        (3, generate_text(400, 3)),
        (4, generate_text(400, 3).title()),
        (5, "too short"),
        (6, passage),
        (7, None),
    ]
    stage_dfs = [create_corpus_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, near_deduped, substring_deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert sorted(row.doc_id for row in filtered) == [1, 2, 3, 4, 6]
    assert sorted(row.doc_id for row in near_deduped) == [1, 2, 3, 6]
    assert {row.doc_id: row.text for row in substring_deduped} == {
        1: rows[0][1],
        2: generate_text(400, 2),
        3: rows[2][1],
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped + mixed)
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert word_counts == {"even": 2 * 400, None: 1.5 * 1260 - 2 * 400}
    decoded = map(load_default_tokenizer().decode, (row.token_ids for row in tokenized))
    assert sorted(decoded) == sorted(row.text for row in mixed)
    assert all(row.round_trips for row in tokenized)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, name, stage
):
    column_names = [
        "kept",
        "fingerprint",
        "n_words",
        "n_removed",
        "size",
        "taken",
        "epoch",
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), *column_names
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.columns == docs_df.columns
    assert {row[column] for row in result_df.collect() for column in column_names} == {
        "mine"
    }


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "source_mixing"])
def test_texts_are_shuffled_only_once(spark, sample_dir, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(dict(corpus_pipeline.STAGES)[stage](session, docs_df, ""))
    assert plan.partition("FileScan")[0].count("Exchange") == 1, plan


def test_tokenize_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "token_ids", "n_tokens"
    )
    rows = corpus_pipeline.tokenize(spark, docs_df, "").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_documents()
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_handles_empty_input(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
