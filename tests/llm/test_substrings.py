"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import queries, sql, substrings
from skytally.llm.substrings import remove_repeats, deduplicate_substrings
from skytally.runtime import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window_words: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, space-joined remaining words) per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            ngram = tuple(words[start : start + window_words])
            if ngram in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_text,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], window_words: int = 20, **options
) -> None:
    deduped_rows = remove_repeats(
        documents(spark, rows), window_words, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window_words))


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [
        (2, "x a  b c\ny\tz"),
        (1, " a b c d "),
        (3, "p q r p q r s"),
        (4, "a b c"),
        (5, None),
    ]
    deduped_rows = (
        remove_repeats(documents(spark, rows), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        " a b c d ",
        "x y\tz",
        "p q r s",
        "",
        None,
    ]
    assert [list(map(tuple, row.removed)) for row in deduped_rows] == [
        [],
        [(1, 4)],
        [(3, 6)],
        [(0, 3)],
        [],
    ]


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


@pytest.mark.parametrize(
    "window, minimiser, vocabulary", [(12, 3, 2), (5, 1, 9), (1, 4, 9000)]
)
def test_random_texts_match_brute_force_across_many_buckets(
    spark, window, minimiser, vocabulary
):
    rng = random.Random(window)
    rows = [
        (doc_id, generate_text(rng.randrange(90), doc_id, vocabulary))
        for doc_id in rng.sample(range(999), 300)
    ]
    assert_matches_brute_force(
        spark, rows, window, minimiser_words=minimiser, bucket_bytes=2000
    )


def test_boilerplate_line_does_not_skew_buckets(spark):
    line = generate_text(25, 0)
    rows = [
        (
            doc_id,
            f"{generate_text(30, 2 * doc_id + 1)} {line} {generate_text(30, 2 * doc_id + 2)}",
        )
        for doc_id in range(1500)
    ]
    assert_matches_brute_force(spark, rows, bucket_bytes=20_000)

    texts_df = documents(spark, rows).selectExpr("cast(text as binary) as text")
    baseline = substrings._MinimiserPartitioner(20, 4, 64)
    skew_aware = substrings._MinimiserPartitioner(
        20, 4, 64, substrings._find_common_minimisers(texts_df, baseline)
    )
    batch = pa.record_batch(
        {
            "doc": range(1500),
            "text_hash": [0] * 1500,
            "text": [text.encode() for _, text in rows],
        }
    )

    def measure_skew(partitioner) -> float:
        bucket_sizes = np.bincount(
            partitioner.super_k_mers(batch).settle()[0].places["bucket"]
        )
        return bucket_sizes.max() / bucket_sizes.mean()

    assert measure_skew(skew_aware) < 1.5 < 5 < measure_skew(baseline)


def test_bucket_deduplicates_incrementally(monkeypatch):
    monkeypatch.setattr(substrings, "_GATHER_BYTES", 500)
    broadcast_stub = type(
        "Shared", (), {"value": substrings._MinimiserPartitioner(20, 4, 1)}
    )
    text = generate_text(50, 0).encode()
    batches = [
        pa.record_batch({"doc": [doc_id], "text_hash": [0], "text": [text]})
        for doc_id in (5, 2, 9)
    ]
    shuffle_blocks = [
        dict(zip(["bucket", "places", "texts"], block))
        for columns in substrings._emit_shuffle_blocks(iter(batches), broadcast_stub)
        for block in zip(*columns)
    ]
    duplicate_spans = substrings._merged(
        np.concatenate(list(substrings._search_bucket(shuffle_blocks, 20)))
    )
    assert duplicate_spans[["doc", "start", "length"]].tolist() == [
        (5, 0, 50),
        (9, 0, 50),
    ]


def test_conflicting_columns_are_overwritten_or_preserved(spark):
    rows = [(1, generate_text(30, 1)), (2, generate_text(30, 1)), (3, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "removed", "doc", "text_hash"
    )
    deduped_df = remove_repeats(docs_df).select("doc_id", "n_words", "n_removed", "doc")
    assert_rows_equal(
        deduped_df, [(1, 30, 0, "mine"), (2, 30, 30, "mine"), (3, 0, 0, "mine")]
    )
    assert_rows_equal(
        deduplicate_substrings(docs_df),
        [(*row, *["mine"] * 5) for row in (rows[0], rows[2])],
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    expected = brute_force_substring_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 20
    )
    expected_hashed = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    result_df = materialize(queries.substring_dedup(spark, sample_dir))
    assert_rows_equal(result_df, expected_hashed)
    assert_matches_sql(result_df, sql.SUBSTRING_DEDUP, sample_dir)
