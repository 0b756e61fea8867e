"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017).
It is trained with stochastic gradient descent on a bounded sample. Its temperature and rejection
threshold are calibrated on the remaining labelled texts.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.llm.tasks import SLICE_BYTES, add_columns, map_batches
from skytally.llm.training import split_for_training

UNDETERMINED = "und"
SUBWORD_LENGTHS = (2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16

_TEMPERATURES = 2.0 ** np.arange(-2, 3.5, 0.5)
_CONFIDENCE_BINS = 200
_BATCH_SIZE = 64
_BLANK_SUBWORDS = 16
_FNV_PRIME = np.uint32(0x01000193)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings per hash bucket and output `weights` per language: 8 MB for any corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as `lang_pred`, its confidence `score` and a `rejected` flag.

        Predictions scoring below the calibrated threshold are rejected. Null texts and texts with
        no letters are labelled 'und', score 0 and are rejected, as is every text if the model had
        no training data. Long texts are not truncated. Ties are broken by language name. Rows are
        scored independently, so duplicates get the same result. Empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> zip:
            return zip(*map(broadcast_model.value.guess, texts.to_pylist()))

        return add_columns(
            docs, predict_batch, "lang_pred string, score double, rejected boolean"
        )

    def guess(self, text: bytes) -> tuple[str, float, bool]:
        """Return `(lang_pred, score, rejected)` for one UTF-8 text. See `identify`."""
        logits = self.logits(text)
        if logits is None:
            return UNDETERMINED, 0.0, True
        probs = _softmax(logits / self.temperature)
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.threshold

    def logits(self, text: bytes) -> np.ndarray | None:
        """Return the logits for the mean subword embedding, or None without subwords or languages.

        The mean is smoothed with a few zero embeddings to avoid overconfidence on very short texts.
        """
        total, count = np.zeros(len(self.languages)), 0
        for buckets in hash_subwords(text):
            total += [
                bucket_logits.take(buckets).sum() for bucket_logits in self._votes
            ]
            count += len(buckets)
        return total / (count + _BLANK_SUBWORDS) if count and self.languages else None

    @cached_property
    def _votes(self) -> np.ndarray:
        """Logits per language and bucket. Both layers are linear, so averaging can happen last."""
        return np.ascontiguousarray((self.embeddings @ self.weights).T)


def train_language_model(
    labelled_docs: DataFrame,
    label: str = "lang",
    sample_bytes: int = 4 << 20,
    steps: int = 400,
    precision: float = 0.995,
) -> LanguageModel:
    """Train on up to roughly `sample_bytes` of text and calibrate on the held-out remainder.

    The threshold is the lowest value, at least 0.5, at which accepted predictions reach the target
    `precision`. Rows with a null `label` or no letters in their text are ignored.
    """
    examples = labelled_docs.select("text", col(label).cast("string").alias("language"))
    with_letters = examples.filter(col("text").rlike(r"\p{L}"))
    split = split_for_training(with_letters, "language", sample_bytes)
    model = _fit(split.sample, steps)
    return _calibrate(model, split.rest, precision)


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets for the character n-grams of each lowercased word, including boundaries."""
    padded_text = f" {text.decode(errors='replace').lower()} "
    overlap = max(SUBWORD_LENGTHS) - 1
    for start in range(0, len(padded_text), SLICE_BYTES):
        chunk = padded_text[start : start + SLICE_BYTES + overlap]
        letters = _letter_lookup_table()[
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        ]
        hashes, is_letter = letters, letters > 0
        for length in range(2, overlap + 2):
            hashes = (hashes[:-1] * _FNV_PRIME + letters[length - 1 :]) * _GOLDEN_RATIO
            if length == 2:
                in_word = is_letter[:-1] | is_letter[1:]
            else:
                in_word = in_word[:-1] & is_letter[length - 2 : -1]
            if length in SUBWORD_LENGTHS:
                buckets = hashes[:SLICE_BYTES][in_word[:SLICE_BYTES]] >> (
                    32 - BUCKET_BITS
                )
                yield buckets.astype(np.intp)


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros_like(code_points)
    for run in regex.finditer(
        r"\p{L}+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[run.start() : run.end()] = code_points[run.start() : run.end()]
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit(sample: dict[str, list[bytes]], steps: int) -> LanguageModel:
    """Train with mini-batch SGD, varying the subword sample size to handle any text length."""
    rng = np.random.default_rng(0)
    languages = tuple(sorted(sample))
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    examples = [
        (np.concatenate(list(hash_subwords(text))).astype(np.int32), label_id)
        for label_id, language in enumerate(languages)
        for text in sample[language]
    ]
    examples = [example for example in examples if len(example[0])]
    steps *= -(-len(languages) // 4) if examples else 0
    for step in range(steps):
        learning_rate, num_subwords = 1 - step / steps, 8 << step % 5
        batch_indexes = rng.integers(len(examples), size=_BATCH_SIZE)
        bags, label_ids = zip(*(examples[index] for index in batch_indexes))
        buckets = np.stack(
            [bag[rng.integers(len(bag), size=num_subwords)] for bag in bags]
        )
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), label_ids] -= 1
        np.subtract.at(
            embeddings,
            buckets,
            (4 * learning_rate / num_subwords * errors @ weights.T)[:, None],
        )
        weights -= learning_rate / _BATCH_SIZE * hidden.T @ errors
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, holdout: DataFrame, precision: float
) -> LanguageModel:
    """Select the temperature by log loss, then the threshold, from a histogram of `holdout` scores."""
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        languages = broadcast_model.value.languages
        for batch in batches:
            rows = zip(
                batch["text"], batch["label"].to_pylist(), batch["weight"].to_pylist()
            )
            scored = [
                (logits, languages.index(label), weight)
                for text, label, weight in rows
                if (logits := broadcast_model.value.logits(text.as_py())) is not None
            ]
            if scored:
                yield from _calibration_outcomes(*map(np.array, zip(*scored)))

    schema = "temperature double, step long, weight double, right double, loss double"
    grouped = map_batches(holdout, evaluate_batches, schema).groupBy(
        "temperature", "step"
    )
    histogram = np.array(grouped.sum("weight", "right", "loss").collect()).reshape(
        -1, 5
    )

    def regularized_loss(temperature: float) -> float:
        """Return log loss plus a penalty favouring 1, which dominates with few examples or no errors."""
        return (
            histogram[histogram[:, 0] == temperature, 4].sum()
            + np.log2(temperature) ** 2
        )

    temperature = float(min(_TEMPERATURES, key=regularized_loss))
    _, bins, weights, correct_weights, _ = histogram[histogram[:, 0] == temperature].T
    threshold_bin = next(
        cutoff
        for cutoff in range(_CONFIDENCE_BINS // 2, _CONFIDENCE_BINS + 1)
        if correct_weights[bins >= cutoff].sum()
        >= precision * weights[bins >= cutoff].sum()
    )
    return replace(
        model, temperature=temperature, threshold=threshold_bin / _CONFIDENCE_BINS
    )


def _calibration_outcomes(
    logits: np.ndarray, label_ids: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    for temperature in _TEMPERATURES:
        probs = _softmax(logits / temperature)
        bins = np.minimum(probs.max(axis=1) * _CONFIDENCE_BINS, _CONFIDENCE_BINS - 1)
        correct_weights = weights * (probs.argmax(axis=1) == label_ids)
        loss = weights * -np.log(probs[np.arange(len(label_ids)), label_ids] + 1e-12)
        yield np.full(len(label_ids), temperature), bins.astype(
            np.int64
        ), weights, correct_weights, loss
