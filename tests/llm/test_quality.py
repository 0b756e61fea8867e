"""Tests for quality rules, text metrics and rule ordering. The low-quality texts are synthetic."""

import pytest

from skytally.llm import queries, sql
from skytally.llm.quality import (
    RULES,
    Document,
    RuleProfile,
    apply_rules,
    drop_rejected,
    profile_rules,
    run_cascade,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(100, 0)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(9, 0),
    "repeated_phrases": f"{CLEAN_TEXT} {generate_text(30, 0)}",
    "repeated_lines": "".join(
        f"{generate_text(1, seed)} follows here\nmenu\nhome\n" for seed in range(20)
    ),
    "stuttering": " ".join(word for word in CLEAN_TEXT.split() for _ in range(3)),
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "few_letters": " ".join(map(str, range(100, 200))),
    "shouting": CLEAN_TEXT.upper(),
    "odd_word_length": CLEAN_TEXT.replace("word", "word" * 9),
}


def test_document_metrics_match_hand_computed_values():
    doc = Document("a b c d é\n \n#x|\na b c d é\n \n#x| \n12, OK OK".encode())
    counts = (
        doc.n_words,
        doc.word_chars,
        doc.n_symbols,
        doc.n_dup_lines,
        doc.n_repeat_words,
    )
    assert counts == (15, 23, 4, 1, 12)
    assert (doc.n_letterless_words, doc.n_capital_words, doc.n_stutters) == (1, 2, 1)


@pytest.mark.parametrize("rule", RULES)
def test_low_quality_text_triggers_only_its_own_rule(rule):
    doc = Document(LOW_QUALITY_TEXTS[rule].encode())
    assert [name for name, should_reject in RULES.items() if should_reject(doc)] == [
        rule
    ]
    assert not RULES[rule](Document(CLEAN_TEXT.encode()))


def test_rules_are_ordered_by_marginal_rejections_per_second():
    outcomes = {
        frozenset(["cheap", "twin"]): 50,
        frozenset(["slow"]): 60,
        frozenset(): 900,
    }
    profile = RuleProfile(
        {"idle": 0.1, "slow": 10.0, "twin": 2.0, "cheap": 1.0}, outcomes
    )
    assert profile.best_order() == ["cheap", "slow", "idle", "twin"]


def test_profiling_estimates_cost_and_selectivity_from_a_sample(spark):
    rules = {
        "slow": lambda doc: sum(range(100_000)) > 0 and doc.n_words > 5,
        "idle": lambda doc: False,
        "quick": lambda doc: doc.n_words < 4,
    }
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 10, doc_id)) for doc_id in range(2000)]
    )
    profile = profile_rules(docs_df, rules, sample_rows=100)
    assert 60 < sum(profile.outcomes.values()) < 150
    assert profile.best_order() == ["quick", "slow", "idle"]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "empty": lambda doc: not doc.words,
        "needs_a_word": lambda doc: doc.words[0] == b"no",
    }
    result_df = run_cascade(documents(spark, [(1, ""), (2, "no"), (3, "yes")]), rules)
    expected = [(1, False, "empty"), (2, False, "needs_a_word"), (3, True, None)]
    assert_rows_equal(result_df.drop("text"), expected)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "kept", "rejected_by"
    )
    valid_rows = [
        row
        for row in make_edge_case_documents()
        if row[1] and row[0] not in (3, 4, 5, -(2**63))
    ]
    assert_rows_equal(
        apply_rules(docs_df).filter("kept").select("doc_id", "text"), valid_rows
    )
    filtered_df = drop_rejected(docs_df)
    assert_rows_equal(
        filtered_df, [(*row, "mine", "mine", "mine") for row in valid_rows]
    )
    plan = get_physical_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_input(spark):
    assert apply_rules(documents(spark, [])).collect() == []


def test_query_matches_sql_on_edge_case_texts(spark, tmp_path):
    texts = [text for _, text in make_edge_case_documents()] + list(
        LOW_QUALITY_TEXTS.values()
    )
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.quality_cascade(spark, str(tmp_path))
    assert_matches_sql(result_df, sql.QUALITY_RESULTS, str(tmp_path))


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.quality_cascade(spark, sample_dir), sql.QUALITY_RESULTS, sample_dir
    )
