"""Document quality filters, evaluated as a short-circuit cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rule order
affects only the cost, not which documents pass. Each rule is therefore profiled on a sample, and
those that reject the most documents per second run first.
"""

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from skytally.llm.arrays import is_run_start
from skytally.llm.tasks import add_columns, apply_preserving_columns
from skytally.llm.words import shingles

log = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_ASCII_NON_LETTERS = bytes(
    byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha()
)


class Document:
    """Lazily computed quality metrics for one UTF-8 text."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup and tables."""
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated five-word windows, including first occurrences."""
        iter_windows = partial(shingles, self.words, REPEAT_WINDOW)
        # Only windows with duplicate hashes are held in memory and compared.
        hashes = np.fromiter(map(hash, iter_windows()), np.int64)
        sorted_hashes = np.sort(hashes)
        if not len(dup_hashes := sorted_hashes[~is_run_start(sorted_hashes)]):
            return 0
        is_repeated = (
            dup_hashes.take(np.searchsorted(dup_hashes, hashes), mode="clip") == hashes
        )
        counts = Counter(compress(iter_windows(), is_repeated.tolist()))
        if 1 in counts.values():
            is_repeated = [counts[window] > 1 for window in iter_windows()]
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))

    @cached_property
    def n_letterless_words(self) -> int:
        """Number of words containing only ASCII digits and punctuation."""
        return self.n_words - len(self.text.translate(None, _ASCII_NON_LETTERS).split())

    @cached_property
    def n_capital_words(self) -> int:
        """Number of uppercase words (at least one of A-Z and none of a-z)."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_stutters(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(eq, self.words, self.words[1:]))


Rules = Mapping[str, Callable[[Document], bool]]

# Each rule returns True to reject. Based on Rae et al., "Scaling language models" (2021).
RULES: Rules = {
    "too_short": lambda doc: doc.n_words < MIN_WORDS,
    "repeated_phrases": lambda doc: 100 * doc.n_repeat_words
    > MAX_REPEAT_PERCENT * doc.n_words,
    "repeated_lines": lambda doc: doc.n_dup_lines > 0.4 * len(doc.lines),
    "stuttering": lambda doc: doc.n_stutters > 0.4 * doc.n_words,
    "symbols": lambda doc: doc.n_symbols > 0 and doc.n_symbols > 0.1 * doc.n_words,
    "few_letters": lambda doc: doc.n_letterless_words > 0.5 * doc.n_words,
    "shouting": lambda doc: doc.n_capital_words > 0.4 * doc.n_words,
    "odd_word_length": lambda doc: not 2 * doc.n_words
    <= doc.word_chars
    <= 20 * doc.n_words,
}


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: CPU seconds per rule and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Rank rules by rejections per second, counting only documents that pass earlier rules."""
        order: list[str] = []

        def score_rule(rule: str) -> tuple[float, float]:
            rejected_count = sum(
                doc_count
                for failed_rules, doc_count in self.outcomes.items()
                if rule in failed_rules and failed_rules.isdisjoint(order)
            )
            return rejected_count / max(self.seconds[rule], 1e-9), -self.seconds[rule]

        while remaining_rules := [rule for rule in self.seconds if rule not in order]:
            order.append(max(remaining_rules, key=score_rule))
        return order


def profile_rules(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = 2000
) -> RuleProfile:
    """Profile each rule in isolation on a random sample of about `sample_rows` documents."""

    def profile_document(text: bytes) -> tuple[list[str], list[float]]:
        failed_rules, seconds = [], []
        for name, should_reject in rules.items():
            start_time = time.thread_time()
            if should_reject(Document(text)):
                failed_rules.append(name)
            seconds.append(time.thread_time() - start_time)
        return failed_rules, seconds

    def profile_batch(texts: pa.Array) -> zip:
        return zip(*map(profile_document, texts.to_pylist()))

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    total_seconds = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes = (
        add_columns(
            sample, profile_batch, "broken array<string>, seconds array<double>"
        )
        .groupBy("broken")
        .agg(count("*").alias("documents"), total_seconds.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(row.seconds[index] for row in outcomes)
            for index, name in enumerate(rules)
        },
        {frozenset(row.broken): row.documents for row in outcomes},
    )


def run_cascade(docs: DataFrame, rules: Rules, report: Sequence[str] = ()) -> DataFrame:
    """Evaluate `rules` in the given order, adding the same columns as `apply_rules`."""

    def evaluate_document(text: bytes) -> tuple:
        doc = Document(text)
        failed_rule = next(
            (name for name, predicate in rules.items() if predicate(doc)), None
        )
        return (
            failed_rule is None,
            failed_rule,
            *(getattr(doc, metric) for metric in report),
        )

    schema = ", ".join(
        ["kept boolean, rejected_by string", *(f"{name} long" for name in report)]
    )
    return add_columns(
        docs, lambda texts: zip(*map(evaluate_document, texts.to_pylist())), schema
    )


def apply_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add a `kept` flag, the `rejected_by` rule name and the `Document` metrics in `report`.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    no shuffle is needed. Null text is treated as empty and rejected as too short. If a text fails
    several rules, the one reported depends on the profiled timings. Empty input gives empty output.
    """
    order = profile_rules(docs, rules, sample_rows).best_order()
    log.info("Quality rules run in the order: %s", ", ".join(order))
    return run_cascade(docs, {name: rules[name] for name in order}, report)


def drop_rejected(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that pass `apply_rules`, with their original columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: apply_rules(df, rules).filter("kept")
    )
