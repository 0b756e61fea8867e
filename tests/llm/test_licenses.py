"""Tests for license detection, using notices embedded in synthetic text."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import licenses, queries
from skytally.llm.license_texts import NOTICES
from skytally.llm.licenses import TemplateIndex, align, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TEMPLATE_INDEX = TemplateIndex(NOTICES)
LICENSE_TEXTS = [
    (name, text.replace("{{", "").replace("}}", "")) for name, text in NOTICES
]
MIT = max((text for name, text in LICENSE_TEXTS if name == "MIT"), key=len)


def scan(text: str, min_coverage: float = 0.8) -> list[licenses.Match]:
    return TEMPLATE_INDEX.scan([text.encode()], min_coverage)[0]


@pytest.mark.parametrize(
    "name, notice", LICENSE_TEXTS, ids=[name for name, _ in NOTICES]
)
def test_distinguishes_each_notice_from_similar_licenses(name, notice):
    text = (
        f"Über © 日本 {generate_text(40, 1)}\n“{notice.upper()}” {generate_text(40, 2)}"
    )
    [match] = scan(text)
    assert (match.license, match.coverage) == (name, 1)
    assert text[match.start : match.end] == notice.upper().strip("./\n")


def test_similar_wording_for_another_license_does_not_match():
    assert scan("Released under the BSD License.") == []
    assert scan("Licensed under CC BY-NC 3.0.") == []
    assert (
        scan("Licensed under the GNU Lesser General Public License, version 3.") == []
    )
    assert scan("Published under the MIT license")[0][:2] == ("MIT", 0.8)


def test_edits_reduce_coverage():
    words = MIT.split()
    edited = (
        words[:20]
        + ["added"] * 6
        + words[20:40]
        + ["changed"]
        + words[41:60]
        + words[64:]
    )
    [match] = scan(" ".join(edited))
    assert match.matched_words == scan(MIT)[0].matched_words - 5
    assert (match.start, match.end) == (0, len(" ".join(edited)) - 1)


def test_partial_notice_matches_only_with_lower_min_coverage():
    partial_notice = MIT[: len(MIT) // 2]
    assert scan(partial_notice) == []
    assert scan(partial_notice, 0.3)[0].coverage == pytest.approx(0.5, abs=0.1)


def test_finds_every_occurrence_of_a_notice():
    assert [match.start for match in scan("All rights reserved. " * 70)] == list(
        range(0, 1470, 21)
    )


def test_matches_do_not_cross_document_boundaries():
    assert TEMPLATE_INDEX.scan([b"all rights", b"reserved"], 0.8) == [[], []]


@given(st.text("abc", max_size=9), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman(template, region):
    scores = {}
    for i, left in enumerate(template):
        for j, right in enumerate(region):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if left == right else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    assert align(template, region, -20, 20)[0] == max(scores.values(), default=0)


def test_handles_edge_case_rows(spark):
    notice = "Free for all friends of cats"
    rows = [
        (1, None),
        (2, ""),
        (None, f"{generate_text(60_000, 1)} {notice}"),
        (4, notice),
        (4, notice),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "licenses", "license")
    scanned_df = scan_licenses(docs_df, [("tied-b", notice), ("tied-a", notice)])
    result_df = scanned_df.selectExpr(
        "doc_id", "array_join(licenses.license, ',')", "license"
    )
    expected = [(1, ""), (2, ""), (None, "tied-a"), (4, "tied-a"), (4, "tied-a")]
    assert_rows_equal(result_df, [(*row, "mine") for row in expected])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_too_short_to_match():
    with pytest.raises(ValueError, match="shorter"):
        TemplateIndex([("MIT", "MIT")])


def test_query_matches_substring_search_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, text in rows:
        counts = [
            (name, text.lower().count(notice.lower()[:-1]))
            for name, notice in LICENSE_TEXTS
        ]
        names = [name for name, count in counts for _ in range(count)]
        expected += [(doc_id, name) for name in names or [None]]
    assert len({name for _, name in expected}) > 3
    assert_rows_equal(
        queries.license_scan(spark, sample_dir).select("doc_id", "license"), expected
    )
