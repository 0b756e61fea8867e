"""Tests that the prefiltered sparse lookup matches a plain left join."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from skytally.llm import substrings
from skytally.llm.sieve import look_up_sparse
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.frames import frame


@pytest.mark.parametrize("filter_words", [1, 16, 1 << 20])
@pytest.mark.parametrize("keys", [0, 300])
def test_lookup_matches_left_join_at_any_filter_saturation(spark, filter_words, keys):
    rows = [(f"row {key}", key) for key in [None, 3, 3, 4, 4, *range(-5, 1000)]]
    input_df = frame(spark, rows, "text string, key long")
    lookup_df = spark.range(keys).select((3 * col("id")).alias("key"), "id")
    result_df = look_up_sparse(
        input_df, lookup_df, "key", limit_bytes=-1, filter_words=filter_words
    )
    id_by_key = {3 * row_id: row_id for row_id in range(keys)}
    assert result_df.columns == ["text", "key", "id"]
    assert_rows_equal(
        result_df, [(text, key, id_by_key.get(key)) for text, key in rows]
    )


def test_substring_dedup_is_unchanged_when_spans_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "removed", "key"
    )
    columns = ["doc_id", "text", "key", "n_words", "n_removed"]
    expected = collect_rows(substrings.remove_repeats(docs_df).select(columns))
    monkeypatch.setattr(
        substrings, "look_up_sparse", partial(look_up_sparse, limit_bytes=-1)
    )
    assert_rows_equal(substrings.remove_repeats(docs_df).select(columns), expected)
