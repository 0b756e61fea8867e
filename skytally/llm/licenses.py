"""Licence notice detection: winnowing finds candidates and banded alignment verifies them.

Texts are normalized to lowercase words. The minimum k-gram hash in each sliding window is selected
as a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003), so a text that shares
`GUARANTEED_MATCH_BYTES` consecutive bytes with a template also shares a fingerprint with it. An
inverted index maps each shared fingerprint to a template and an alignment diagonal. Local alignment
around those diagonals tolerates inserted, deleted and substituted words.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    sliding_argmin,
    is_run_start,
)
from skytally.llm.license_texts import NOTICES
from skytally.llm.tasks import add_columns
from skytally.llm.words import NORMALIZATION_TABLE

_KGRAM_BYTES = 12
_WINNOW_WIDTH = 5
_HASH_BATCH_SIZE = 1 << 15
GUARANTEED_MATCH_BYTES = _KGRAM_BYTES + _WINNOW_WIDTH - 1
MAX_TEMPLATE_BYTES = 8 << 20

# Number of words by which an alignment may deviate from its fingerprint diagonals.
_BAND_MARGIN = 8
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_REQUIRED_PHRASE_PATTERN = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)
# UTF-8 sequences for symbols such as the copyright sign, no-break space, curly quotes and dashes.
_MULTIBYTE_PUNCTUATION = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"),
)


class Match(NamedTuple):
    """A notice at character span [`start`, `end`), with the fraction of its template matched."""

    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing every `Match` in the full text, ordered by position.

    Templates are (licence, text) pairs. Matching ignores case, punctuation and line breaks. A
    template's `{{required phrases}}`, such as a name or version, must appear word for word.
    Overlapping matches are resolved by alignment score, then coverage, then licence name. Null or
    empty texts and texts without a notice get an empty list. Rows are scanned independently with no
    shuffle, so duplicates get the same result. Empty input gives empty output.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def scan_batch(texts: pa.Array) -> list[list[list[Match]]]:
        return [broadcast_index.value.scan(texts.to_pylist(), min_coverage)]

    match_schema = (
        "license: string, coverage: double, matched_words: int, start: int, end: int"
    )
    return add_columns(docs, scan_batch, f"licenses array<struct<{match_schema}>>")


class _NormalizedTexts:
    """Texts concatenated into one byte string of lowercase words, each followed by a space."""

    def __init__(self, texts: list[bytes]) -> None:
        joined = b" ".join([*texts, b""])
        for pattern in _MULTIBYTE_PUNCTUATION:
            joined = pattern.sub(lambda match: b" " * len(match[0]), joined)
        buffer = np.frombuffer(joined.translate(NORMALIZATION_TABLE), np.uint8)
        keep_mask = buffer != ord(" ")
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        keep_mask[self.ends] = True
        self.spaced = buffer[keep_mask].tobytes()
        self.offsets = lengths_to_offsets(self.ends - self.starts + 1)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.first_words = np.searchsorted(self.starts, self.text_starts)

    def words(self, start: int, stop: int) -> list[bytes]:
        return self.spaced[self.offsets[start] : self.offsets[stop]].split()

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fingerprints(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of winnowed hashes and the start offsets of their k-grams."""
        for start in range(
            0, len(self.spaced) - GUARANTEED_MATCH_BYTES + 1, _HASH_BATCH_SIZE
        ):
            chunk = self.spaced[
                start : start + _HASH_BATCH_SIZE + GUARANTEED_MATCH_BYTES - 1
            ]
            prefixes, suffixes = (
                np.ndarray(
                    len(chunk) - _KGRAM_BYTES + 1, "<u8", chunk, offset, strides=[1]
                )
                for offset in (0, _KGRAM_BYTES - 8)
            )
            hashes = splitmix64(prefixes * np.uint64(0xFF51AFD7ED558CCD) + suffixes)
            positions = sliding_argmin(hashes, _WINNOW_WIDTH)
            positions = positions[is_run_start(positions)]
            yield hashes[positions], start + positions


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to (template, word position)."""

    _FILTER_MASK = np.uint64((1 << 22) - 1)

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                "The templates are too large for an index that every executor holds."
            )
        self._names = [name for name, _ in templates]
        self._words: list[tuple[bytes, ...]] = []
        self._required = [
            list(map(_normalize_phrase, _REQUIRED_PHRASE_PATTERN.findall(text)))
            for _, text in templates
        ]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._may_be_posted = np.zeros(self._FILTER_MASK + 1, bool)
        for template_id, (name, text) in enumerate(templates):
            normalized = _NormalizedTexts([text.encode()])
            if len(normalized.spaced) < GUARANTEED_MATCH_BYTES:
                raise ValueError(
                    f"A template of {name} is shorter than {GUARANTEED_MATCH_BYTES} bytes."
                )
            self._words.append(tuple(normalized.spaced.split()))
            for hashes, positions in normalized.fingerprints():
                self._may_be_posted[hashes & self._FILTER_MASK] = True
                for fingerprint, word_pos in zip(
                    hashes.tolist(), normalized.word_at(positions).tolist()
                ):
                    self._postings.setdefault(fingerprint, []).append(
                        (template_id, word_pos)
                    )

    def scan(self, texts: list[bytes], min_coverage: float) -> list[list[Match]]:
        """Return the licence matches for each UTF-8 text."""
        normalized = _NormalizedTexts(texts)
        matches: list[list[tuple[int, Match]]] = [[] for _ in texts]
        for (text_id, template_id), diagonals in self._candidates(normalized).items():
            for band in _group_into_bands(sorted(diagonals)):
                matches[text_id] += self._matches(
                    normalized, text_id, template_id, band, min_coverage
                )
        return [
            _select_non_overlapping(scored, text) if scored else []
            for scored, text in zip(matches, texts)
        ]

    def _candidates(
        self, normalized: _NormalizedTexts
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start word positions (diagonals) for each (text, template) pair."""
        diagonals = defaultdict(set)
        for hashes, positions in normalized.fingerprints():
            candidate_mask = self._may_be_posted[hashes & self._FILTER_MASK]
            word_positions = normalized.word_at(positions[candidate_mask])
            text_ids = (
                np.searchsorted(normalized.first_words, word_positions, "right") - 1
            )
            for key, text_id, word_pos in zip(
                hashes[candidate_mask].tolist(),
                text_ids.tolist(),
                word_positions.tolist(),
            ):
                for template_id, template_word_pos in self._postings.get(key, ()):
                    diagonals[text_id, template_id].add(word_pos - template_word_pos)
        return diagonals

    def _matches(
        self,
        normalized: _NormalizedTexts,
        text: int,
        template: int,
        band: tuple[int, int],
        min_coverage: float,
    ) -> Iterator[tuple[int, Match]]:
        """Yield (score, match) pairs within one band, with spans as byte offsets."""
        words, text_start, (low, high) = (
            self._words[template],
            normalized.text_starts[text],
            band,
        )
        start = max(low, int(normalized.first_words[text]))
        stop = min(high + len(words), normalized.first_words[text + 1])
        region = _mask_unknown_words(normalized.words(start, stop), words)
        alignments = _find_alignments(
            words, region, low - start, high - start, min_coverage * len(words)
        )
        for score, matched, first, last in alignments:
            first, last = start + first, start + last
            matched_text = b" ".join([b"", *normalized.words(first, last + 1), b""])
            if all(phrase in matched_text for phrase in self._required[template]):
                span = (
                    normalized.starts[first] - text_start,
                    normalized.ends[last] - text_start,
                )
                yield score, Match(
                    self._names[template], matched / len(words), matched, *span
                )


def _normalize_phrase(text: str) -> bytes:
    return b" " + _NormalizedTexts([text.encode()]).spaced


def _group_into_bands(diagonals: list[int]) -> Iterator[tuple[int, int]]:
    """Group sorted diagonals into bands of bounded width, padded by `_BAND_MARGIN` on each side."""
    low = high = diagonals[0]
    for diagonal in diagonals:
        if diagonal - high > 3 * _BAND_MARGIN or diagonal - low > 8 * _BAND_MARGIN:
            yield low - _BAND_MARGIN, high + _BAND_MARGIN
            low = diagonal
        high = diagonal
    yield low - _BAND_MARGIN, high + _BAND_MARGIN


def _mask_unknown_words(
    words: list[bytes], template: tuple[bytes, ...]
) -> tuple[bytes | None, ...]:
    """Replace words not in the template with None, so cached alignments are reused across texts."""
    vocabulary = set(template)
    return tuple(word if word in vocabulary else None for word in words)


@lru_cache(maxsize=1024)
def _find_alignments(
    template: tuple, region: tuple, low: int, high: int, needed: float
) -> list[tuple]:
    """Return non-overlapping alignments in the band matching at least `needed` words, best first."""
    alignments = []
    while len(region) - region.count(None) >= needed:
        score, matched, first, last = align(template, region, low, high)
        if not score or matched < needed:
            break
        alignments.append((score, matched, first, last))
        region = (*region[:first], *[None] * (last + 1 - first), *region[last + 1 :])
    return alignments


def align(
    template: Sequence, region: Sequence, low: int, high: int
) -> tuple[int, int, int, int]:
    """Run banded Smith-Waterman, comparing `template[i]` with `region[i + low]` to `region[i + high]`.

    Returns the best alignment's score, matched word count, and first and last index in `region`.
    """
    empty_cell = (0, 0, 0)
    best, prev_row = (0, 0, 0, 0), {}
    for row, word in enumerate(template):
        current_row = {}
        for col in range(max(row + low, 0), min(row + high + 1, len(region))):
            score, matched, first = prev_row.get(col - 1, (0, 0, col))
            if region[col] == word:
                diagonal_move = (score + _MATCH, matched + 1, first)
            else:
                diagonal_move = (score + _MISMATCH, matched, first)
            score, matched, first = max(
                prev_row.get(col, empty_cell), current_row.get(col - 1, empty_cell)
            )
            cell = max(diagonal_move, (score + _GAP, matched, first))
            if cell[0] > 0:
                current_row[col] = cell
                best = max(best, (*cell, col))
        prev_row = current_row
    return best


def _select_non_overlapping(
    scored: list[tuple[int, Match]], text: bytes
) -> list[Match]:
    """Return the best non-overlapping matches in order, converting byte spans to character spans."""
    is_covered = np.zeros(len(text), bool)
    selected = []
    for _, match in sorted(
        scored, key=lambda pair: (-pair[0], -pair[1].coverage, pair[1])
    ):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    selected.sort(key=lambda match: match.start)
    return [
        m._replace(start=int(char_offsets[m.start]), end=int(char_offsets[m.end]))
        for m in selected
    ]
