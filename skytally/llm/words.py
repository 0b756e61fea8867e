"""Whitespace tokenization of UTF-8 texts, matching `bytes.split` but stored as offsets."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from xxhash import xxh3_64_intdigest

from skytally.llm.arrays import lengths_to_offsets, concat_ranges

# `bytes.translate` table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)

_SPACE = ord(" ")
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text `i` has `counts[i]` words, starting at word index `firsts[i]`.
    """

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        word_mask = ~_IS_WHITESPACE[raw]
        starts, ends = _word_boundaries(word_mask)
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

        self._offsets = lengths_to_offsets(ends - starts + 1)
        word_mask[ends] = True
        normalized = raw[word_mask]
        normalized[self._offsets[1:] - 1] = _SPACE
        self._spaced = normalized.tobytes()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word window within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.firsts, window_counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Yield a space-joined phrase of `lengths` words from each word index in `starts`."""
        normalized = self._spaced
        ends = self._offsets[starts + lengths] - 1
        return (
            normalized[a:b]
            for a, b in zip(memoryview(self._offsets[starts]), memoryview(ends))
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of each phrase produced by `phrases`."""
        digests = map(xxh3_64_intdigest, self.phrases(starts, length))
        return np.fromiter(digests, np.uint64, len(starts))


def shingles(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """Yield each n-gram of `length` consecutive words, in order."""
    return zip(*(islice(words, offset, None) for offset in range(length)))


def spans_to_mask(spans: Iterable[dict[str, int]], word_count: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any half-open [`start`, `end`) span."""
    mask = np.zeros(word_count, bool)
    for span in spans:
        mask[span["start"] : span["end"]] = True
    return mask


def keep_words(text: bytes, keep_mask: np.ndarray) -> bytes:
    """Return the words selected by `keep_mask`, separated by their original trailing whitespace.

    If every word is selected, `text` is returned unchanged.
    """
    if keep_mask.all():
        return text
    raw = np.frombuffer(text, np.uint8)
    starts, _ = _word_boundaries(~_IS_WHITESPACE[raw])
    return (
        raw[starts[0] :][np.repeat(keep_mask, np.diff(starts, append=len(raw)))]
        .tobytes()
        .rstrip()
    )


def _word_boundaries(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transitions = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]
