"""Toxicity classification by compression distance, with one Zstandard dictionary per class.

Each short window of a text is compressed with both the toxic and the ordinary dictionary, and is
flagged if the toxic output is shorter by a given margin. The margin and the mapping from bytes
saved in flagged windows to a probability are calibrated on all held-out labelled texts.

Toxic texts consist mostly of ordinary words, so dictionaries trained on full texts would differ
mainly by noise. Each dictionary is therefore trained on the distinctive words of its class, and the
ordinary one also gets fragments of ordinary words that resemble toxic words. A checksum is appended
to each word so that a whole-word match compresses better than a substring match inside a harmless
word.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log1p, posexplode, when
from xxhash import xxh32_digest

from skytally.llm.tasks import add_columns, temp_column_name
from skytally.llm.training import split_for_training
from skytally.llm.words import NORMALIZATION_TABLE

WINDOW_WORDS = 6
MARGINS = range(1, 9)
DICTIONARY_BYTES = 64 * 1024

_MATCH_BYTES = 6
# A distinctive word must be this many times as frequent in its class and pass a significance test.
_MIN_FREQUENCY_RATIO = 20
_MAX_USES_PER_TEXT = 3
_STEM_BYTES = 4
# Zstandard only compresses a window if that saves a few bytes. This padding guarantees the saving.
_PADDING = b"\xff" * 24
_SEPARATOR = b"\xfe"
# Calibration prior: the intercept and the coefficients for saved bytes and window count.
_PRIOR = np.array([-3.0, 2.5, -0.5])


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and ordinary compression dictionaries, each at most `DICTIONARY_BYTES` long."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic_texts: list[bytes], ordinary_texts: list[bytes]
    ) -> "Dictionaries":
        toxic_counts = _count_word_contexts(toxic_texts)
        ordinary_counts = _count_word_contexts(ordinary_texts)
        toxic_words = _find_distinctive_words(toxic_counts, ordinary_counts)
        ordinary_samples = [
            *_encode_words(_find_distinctive_words(ordinary_counts, toxic_counts)),
            *_find_matching_fragments(ordinary_counts, toxic_words),
        ]
        return cls(
            _train_dictionary(_encode_words(toxic_words)),
            _train_dictionary(ordinary_samples),
        )

    def count_windows(self, texts: list[bytes]) -> list[list[int]]:
        """Return each text's window count, then the bytes saved in flagged windows per margin."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        incompressible = bytes(range(48)) + _PADDING
        overhead = len(compress_toxic(incompressible)) - len(incompressible)

        def compute_gain(window: bytes) -> int:
            """Return ordinary minus toxic size, or 0 if the toxic dictionary saves nothing."""
            toxic_size = len(compress_toxic(window))
            return (
                len(compress_ordinary(window)) - toxic_size
                if toxic_size < len(window) + overhead
                else 0
            )

        def compute_counts(text: bytes) -> list[int]:
            gains = Counter(map(compute_gain, _iter_windows(text)))
            saved_bytes = (
                sum(gain * gains[gain] for gain in gains if gain >= margin)
                for margin in MARGINS
            )
            return [gains.total(), *saved_bytes]

        return list(map(compute_counts, texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: dictionaries, flagging `margin` in bytes and logistic `coefficients`."""

    dictionaries: Dictionaries
    margin: int
    coefficients: tuple[float, float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the columns `saved_bytes`, `score` (0 to 1) and `predicted` (0 or 1).

        Long texts are not truncated. Null and empty texts have no windows and score 0. A score of
        at least 0.5 predicts 1. Rows are scored independently, so duplicates get the same score,
        and empty input returns an empty result.
        """
        counts_col = temp_column_name()
        num_windows = col(counts_col)[0]
        saved_bytes = col(counts_col)[1 + MARGINS.index(self.margin)]
        terms = zip(self.coefficients, _features(saved_bytes, num_windows))
        probability = 1 / (1 + exp(-sum(weight * feature for weight, feature in terms)))
        score = when(num_windows > 0, probability).otherwise(0.0)
        output_cols = {
            "saved_bytes": saved_bytes,
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }
        return (
            _with_window_counts(docs, self.dictionaries, counts_col)
            .withColumns(output_cols)
            .drop(counts_col)
        )


def train_toxicity(
    labelled_df: DataFrame, label: str = "toxic", sample_bytes: int = 12 << 20
) -> ToxicityModel:
    """Train dictionaries on up to roughly `sample_bytes` of text and calibrate on held-out rows.

    The `label` column is 1 for toxic and 0 for ordinary; rows with a null label are ignored. If
    either class has no examples, the dictionaries are identical and no window is ever flagged.
    """
    examples = labelled_df.select("text", col(label).cast("boolean").alias("toxic"))
    split = split_for_training(examples, "toxic", sample_bytes)
    dictionaries = Dictionaries.train(
        split.sample.get(True, []), split.sample.get(False, [])
    )

    counts = col("counts")
    saved_by_margin = posexplode(F.slice(counts, 2, len(MARGINS))).alias(
        "margin", "saved"
    )
    # Round the log features to 0.1 so any number of documents aggregates to a few thousand bins.
    feature_bin = array(
        *(F.round(feature, 1) for feature in _features(col("saved"), counts[0]))
    )
    bins = (
        _with_window_counts(split.rest, dictionaries, "counts")
        .select("label", "weight", "counts", saved_by_margin)
        .groupBy("margin", feature_bin.alias("features"), "label")
        .agg((F.count("*") * F.max("weight")).alias("weight"))
        .collect()
    )
    fits = {
        margin: _fit_logistic(
            sorted(row[1:] for row in bins if row.margin == margin_index)
        )
        for margin_index, margin in enumerate(MARGINS)
    }
    best_margin = min(fits, key=lambda margin: fits[margin][0])
    return ToxicityModel(dictionaries, best_margin, fits[best_margin][1])


def _words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace and punctuation."""
    return text.translate(NORMALIZATION_TABLE).split()


def _encode_words(words: list[bytes]) -> list[bytes]:
    """Prefix each word with a space and append its checksum."""
    return list(map(b"".join, zip(repeat(b" "), words, map(xxh32_digest, words))))


def _iter_windows(text: bytes) -> Iterator[bytes]:
    words = _encode_words(_words(text))
    for start in range(0, len(words), WINDOW_WORDS):
        yield b"".join(words[start : start + WINDOW_WORDS]) + _PADDING


def _count_word_contexts(texts: list[bytes]) -> Counter[bytes]:
    """Count the distinct trigram contexts of each word, capped at `_MAX_USES_PER_TEXT` per text.

    This prevents near-duplicates or a single repetitive text from making a word distinctive.
    """
    seen, total_counts = set(), Counter()
    for words in map(_words, texts):
        padded = [b"", *words, b""]
        text_counts = Counter()
        for trigram in zip(padded, words, padded[2:]):
            if (key := xxh32_digest(b" ".join(trigram))) not in seen:
                seen.add(key)
                text_counts[trigram[1]] += 1
        total_counts.update(
            {
                word: min(count, _MAX_USES_PER_TEXT)
                for word, count in text_counts.items()
            }
        )
    return total_counts


def _find_distinctive_words(own: Counter[bytes], other: Counter[bytes]) -> list[bytes]:
    """Find words far more frequent in `own` than in `other`, using a likelihood-ratio test.

    The threshold grows with the number of words tested to correct for multiple comparisons. The few
    words that share a stem with a significant word, such as inflections, are retested separately.
    """
    if not own or not other:
        return []
    own_fraction = own.total() / (own.total() + other.total())

    def log_likelihood_ratio(word: bytes) -> float:
        own_count, other_count = own[word], other[word]
        if own_count / own_fraction < _MIN_FREQUENCY_RATIO * other_count / (
            1 - own_fraction
        ):
            return -math.inf
        own_term = own_count * math.log(
            own_count / (own_count + other_count) / own_fraction
        )
        return own_term + other_count * math.log(
            max(other_count, 1) / (own_count + other_count) / (1 - own_fraction)
        )

    candidates = (word for word in own if own[word] > _MAX_USES_PER_TEXT)
    significant = {
        word for word in candidates if log_likelihood_ratio(word) > math.log(len(own))
    }
    stems = {word[:_STEM_BYTES] for word in significant}
    related = [word for word in own if word[:_STEM_BYTES] in stems]
    return sorted(
        word for word in related if log_likelihood_ratio(word) > math.log(len(related))
    )


def _find_matching_fragments(
    words: Iterable[bytes], toxic_words: list[bytes]
) -> Iterator[bytes]:
    """Yield the substrings of `words` that a dictionary of `toxic_words` could match."""

    def get_ngrams(word: bytes) -> list[bytes]:
        return [word[i : i + _MATCH_BYTES] for i in range(len(word) - _MATCH_BYTES + 1)]

    toxic_ngrams = {
        ngram for toxic_word in toxic_words for ngram in get_ngrams(b" " + toxic_word)
    }
    for word in sorted(b" " + word for word in set(words) - set(toxic_words)):
        if offsets := [
            i for i, ngram in enumerate(get_ngrams(word)) if ngram in toxic_ngrams
        ]:
            yield word[offsets[0] : offsets[-1] + _MATCH_BYTES]


def _train_dictionary(samples: Iterable[bytes]) -> bytes:
    """Concatenate the distinct `samples` if they fit in a dictionary, else train with Zstandard."""
    samples = [sample + _SEPARATOR for sample in samples]
    content = b"".join(dict.fromkeys(samples))
    if len(content) <= DICTIONARY_BYTES:
        return content
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=_MATCH_BYTES
    ).as_bytes()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MATCH_BYTES,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=6,
    )
    # Load as raw content so both dictionaries encode unmatched bytes at the same cost.
    padded = _SEPARATOR * 8 + content + _SEPARATOR * 8
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _with_window_counts(
    docs: DataFrame, dictionaries: Dictionaries, name: str
) -> DataFrame:
    def count_windows(texts: pa.Array) -> list[list[list[int]]]:
        return [dictionaries.count_windows(texts.to_pylist())]

    return add_columns(docs, count_windows, f"{name} array<long>")


def _features(saved_bytes: Column, num_windows: Column) -> list[Column]:
    return [lit(1.0), log1p(saved_bytes), log1p(num_windows)]


def _fit_logistic(
    bins: list[tuple], steps: int = 60
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with Newton's method and return its loss and coefficients.

    Each bin is a (features, label, weight) tuple.
    """
    features = np.array([row[0] for row in bins]).reshape(-1, len(_PRIOR))
    labels, weights = np.array([row[1:] for row in bins], float).reshape(-1, 2).T

    def compute_loss(candidate: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ candidate))
        return log_loss + np.sum((candidate - _PRIOR) ** 2) / 2

    coefs = _PRIOR
    for _ in range(steps):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weights * (probs - labels)) + coefs - _PRIOR
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step / 4**damping for damping in range(5)), key=compute_loss
        )
    return compute_loss(coefs), tuple(coefs.tolist())
