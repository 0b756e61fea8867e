"""Test language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from skytally.llm import language, queries
from skytally.llm.language import LanguageModel, hash_subwords, train_language_model
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, read_sample_rows, with_conflicting_columns
from tests.llm.frames import frame


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        queries.read_documents(spark, sample_dir).filter("doc_id < 600")
    )


@pytest.fixture(scope="module")
def unseen(sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "lang", "text")
    return [(lang, text) for doc_id, lang, text in rows if doc_id >= 600]


def get_sorted_subword_ids(text: str) -> list[int]:
    return sorted(np.concatenate(list(hash_subwords(text.encode()))))


def test_subwords_are_lowercased_and_respect_word_boundaries():
    assert len(get_sorted_subword_ids("abc")) == 4 + 3 + 2
    assert get_sorted_subword_ids("Über, 12 ALLES!") == sorted(
        get_sorted_subword_ids("alles") + get_sorted_subword_ids("über")
    )


def test_chunking_long_text_preserves_subwords(monkeypatch):
    text = "a text that is cut within its words"
    expected = get_sorted_subword_ids(text)
    monkeypatch.setattr(language, "SLICE_BYTES", 5)
    assert get_sorted_subword_ids(text) == expected


def test_identify_handles_edge_case_documents(spark, model, unseen):
    english, german = (
        [text for lang, text in unseen if lang == code] for code in ("en", "de")
    )
    mostly_german = " ".join(english[:3] + german * 4)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (None, mostly_german),
        *[(5, english[0])] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "lang_pred", "lang"
    )
    predictions_df = model.identify(docs_df).selectExpr(
        "doc_id", "lang_pred", "score > 0", "rejected", "lang"
    )
    expected_rejected = [(doc_id, "und", False, True, "mine") for doc_id in (1, 2, 3)]
    expected_accepted = [
        (*pred, True, False, "mine") for pred in [(None, "de"), (5, "en"), (5, "en")]
    ]
    assert_rows_equal(predictions_df, expected_rejected + expected_accepted)


def test_rejects_script_not_seen_in_training(model):
    pred, _, rejected = model.guess("Это предложение написано на другом языке".encode())
    assert pred in model.languages and rejected


def test_accepted_predictions_are_more_accurate_than_rejected(model, unseen):
    predictions = [
        (model.guess(text.split()[0].encode()), lang) for lang, text in unseen
    ]
    accepted_correct = [
        pred == lang for (pred, _, rejected), lang in predictions if not rejected
    ]
    rejected_correct = [
        pred == lang for (pred, _, rejected), lang in predictions if rejected
    ]
    assert np.mean(accepted_correct) > 0.9 and np.mean(accepted_correct) > np.mean(
        rejected_correct or [0]
    )


def test_tie_resolves_to_first_language():
    zero_weight_model = LanguageModel(
        ("aa", "bb"), np.zeros((1 << language.BUCKET_BITS, 1)), np.zeros((1, 2))
    )
    assert zero_weight_model.guess(b"word")[:2] == ("aa", 0.5)


def test_learns_label_from_single_example(spark):
    rows = [
        ("aaa aab", "x"),
        ("zzz zzy", "y"),
        ("123", "digits"),
        (None, "x"),
        ("qqq", None),
    ]
    trained_model = train_language_model(
        frame(spark, rows, "text string, lang string"), steps=50
    )
    assert trained_model.languages == ("x", "y")
    assert [trained_model.guess(text)[0] for text in (b"aaa", b"zzy")] == ["x", "y"]


def test_handles_empty_training_data(spark):
    empty_df = frame(spark, [], "text string, lang string")
    empty_model = train_language_model(empty_df)
    assert empty_model.identify(empty_df).collect() == []
    assert empty_model.guess(b"word") == ("und", 0.0, True)


def test_language_id_query_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
