"""Tests for toxicity scoring on held-out text. The insults are made-up words."""

import random
import zlib
from collections import Counter

import pytest

from skytally.llm import queries, toxicity
from skytally.llm.toxicity import Dictionaries, ToxicityModel, train_toxicity
from skytally.llm.training import split_for_training
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.frames import frame

INSULTS = ["grubnik", "flarp", "snotwaffle"]
LABELLED_TEXT_SCHEMA = "text string, toxic int"


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(100, seed).split()
    for position in rng.sample(range(100), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(insulting(seed), 1) for seed in range(80)] + [
        (insulting(99), None),
        (None, 0),
    ]
    rows += [(generate_text(100, seed), 0) for seed in range(100, 500)]
    return train_toxicity(frame(spark, rows, LABELLED_TEXT_SCHEMA))


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(20_000, 1) + " Grubnik, FLARP!" * 100
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(20_000, 1)),
        (None, text_with_toxic_suffix),
    ]
    rows += [(5, insulting(999))] * 2
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "predicted", "toxic"
    )
    scored_df = model.score(docs_df).selectExpr(
        "doc_id", "score = 0", "predicted", "toxic"
    )
    expected = [
        (1, True, 0),
        (2, True, 0),
        (3, False, 0),
        (None, False, 1),
        *[(5, False, 1)] * 2,
    ]
    assert_rows_equal(scored_df, [(*row, "mine") for row in expected])


def test_detects_insult_at_any_window_offset(model):
    texts = [b"x " * offset + b"flarp" + b" y" * (offset % 7) for offset in range(50)]
    assert all(
        savings > 0 for _, savings, *_ in model.dictionaries.count_windows(texts)
    )


def test_toxic_near_duplicates_do_not_make_benign_words_score_as_toxic():
    toxic_texts = [f"{insulting(0)} harmless words {i}" for i in range(200)]
    toxic_texts += map(insulting, range(80))
    benign_texts = [generate_text(100, seed).encode() for seed in range(100, 500)]
    dictionaries = Dictionaries.train(
        [text.encode() for text in toxic_texts], benign_texts
    )
    [(_, benign_savings, *_), (_, toxic_savings, *_)] = dictionaries.count_windows(
        [b"harmless", b"snotwaffle"]
    )
    assert benign_savings == 0 < toxic_savings


def test_dictionary_respects_size_limit_and_still_detects_insults(monkeypatch):
    monkeypatch.setattr(toxicity, "DICTIONARY_BYTES", 1024)
    toxic_texts = [
        generate_text(200, seed, 300).replace("word", "flarp").encode()
        for seed in range(60)
    ]
    benign_texts = [generate_text(200, seed).encode() for seed in range(100, 160)]
    dictionaries = Dictionaries.train(toxic_texts[1:], benign_texts[1:])
    [(_, toxic_savings, *_), (_, benign_savings, *_)] = dictionaries.count_windows(
        [toxic_texts[0], benign_texts[0]]
    )
    assert len(dictionaries.toxic) <= 1024 and benign_savings == 0 < toxic_savings


def test_score_at_threshold_predicts_toxic(spark):
    zero_weight_model = ToxicityModel(Dictionaries(b"", b""), 1, (0.0, 0.0, 0.0))
    scored_df = zero_weight_model.score(documents(spark, [(1, "some text")]))
    assert_rows_equal(scored_df.select("score", "predicted"), [(0.5, 1)])


def test_handles_empty_input(spark):
    empty_model = train_toxicity(frame(spark, [], LABELLED_TEXT_SCHEMA))
    assert empty_model.score(documents(spark, [])).collect() == []
    assert (
        empty_model.score(documents(spark, [(1, insulting(1))])).first().predicted == 0
    )


def test_training_sample_is_bounded_and_disjoint_from_remaining_rows(spark):
    rows = [(generate_text(100, seed % 300), seed % 3) for seed in range(900)]
    split = split_for_training(
        frame(spark, rows, LABELLED_TEXT_SCHEMA), "toxic", 30_000
    )
    sampled_texts = [text for texts in split.sample.values() for text in texts]
    assert sorted(split.sample) == [0, 1, 2] and len(set(sampled_texts)) == len(
        sampled_texts
    )
    assert 10_000 < sum(map(len, sampled_texts)) < 33_300
    remaining_texts = [bytes(row.text) for row in split.rest.collect()]
    assert len(remaining_texts) > 750 and set(remaining_texts).isdisjoint(sampled_texts)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_sample_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_sample_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    confusion = Counter(
        (toxic, predictions[doc_id], quality)
        for doc_id, toxic, quality in labels
        if doc_id in predictions
    )
    true_positives = confusion[1, 1, 0] + confusion[1, 1, 1]
    assert confusion[0, 1, 0] + confusion[0, 1, 1] < 0.05 * true_positives
    assert confusion[1, 0, 1] < 0.05 * confusion[1, 1, 1]
    # Some low-quality texts are labelled toxic even though they contain no insults.
    assert confusion[1, 0, 0] + confusion[1, 0, 1] < 0.1 * true_positives
