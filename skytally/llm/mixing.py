"""Weighted source mixing in fixed-length blocks of words.

Each source's documents are concatenated in hash order and split into blocks. Each output shard
allocates its slots to sources by multinomial sampling. A source's slots are mapped to its blocks
through a new pseudorandom permutation for each epoch, and the blocks are then joined to the slots
by index. Shards are computed independently, and text is shuffled only when the mix is read.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from skytally.llm.arrays import concat_ranges, splitmix64
from skytally.llm.tasks import (
    add_columns,
    map_batches,
    task_count,
    text_bytes,
    temp_column_name,
)
from skytally.llm.words import spans_to_mask, keep_words
from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.runtime import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_DOCUMENTS_PER_SECTION = 1_000_000
_FEISTEL_STEPS = 4


@dataclass(frozen=True)
class Mix:
    """A weighted mix of `docs`, available as `blocks`, `documents` or a `usage` report.

    `layout` holds each row's word `offset` in its source's `stream`. `pieces` holds the word span
    [`start`, `end`) that each row contributes to the block at a given `shard` and `slot`.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
        word_count = F.sum(col("end") - col("start")).alias("taken")
        sampled_counts = materialize(
            self.pieces.groupBy("stream", "offset").agg(word_count)
        )
        rows = look_up(self.layout, sampled_counts, ["stream", "offset"]).fillna(
            0, ["taken"]
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self) -> DataFrame:
        """Return each row once per epoch that samples it, with only the sampled words in `text`."""
        spans_col = temp_column_name()
        sampled_text_col = temp_column_name()
        doc_spans = self.pieces.groupBy("identity", "offset", "epoch").agg(
            collect_list(struct("start", "end")).alias(spans_col)
        )
        rows = self._with_documents(doc_spans.select("identity", spans_col))
        extracted = add_columns(
            rows,
            _keep_span_words,
            f"{sampled_text_col} binary",
            text_bytes(),
            col(spans_col),
        )
        return extracted.withColumn("text", col(sampled_text_col).cast("string")).drop(
            spans_col, sampled_text_col
        )

    def blocks(self) -> DataFrame:
        """Return one row per block with its `shard`, `slot`, `source`, `doc_ids` and `text`."""
        spans_col = temp_column_name()
        span = struct("shard", "slot", "offset", "start", "end")
        doc_spans = self.pieces.groupBy("identity", "offset").agg(
            collect_list(span).alias(spans_col)
        )
        rows = self._with_documents(doc_spans.select("identity", spans_col))
        extracted = add_columns(
            rows,
            _extract_span_texts,
            "parts array<binary>",
            text_bytes(),
            col(spans_col),
        )
        parts = extracted.select(
            "doc_id", "source", inline(arrays_zip(spans_col, "parts"))
        )
        part = struct(
            f"{spans_col}.offset", "doc_id", col("parts").cast("string").alias("text")
        )
        sorted_parts = array_sort(collect_list(part))
        return parts.groupBy(f"{spans_col}.shard", f"{spans_col}.slot", "source").agg(
            sorted_parts["doc_id"].alias("doc_ids"),
            array_join(sorted_parts["text"], " ").alias("text"),
        )

    def _with_documents(self, doc_spans: DataFrame) -> DataFrame:
        join_key = temp_column_name()
        docs = self.docs.withColumn(join_key, _row_key()).dropDuplicates([join_key])
        return docs.join(
            doc_spans.withColumnRenamed("identity", join_key), join_key
        ).drop(join_key)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample `volume` times the word count of `docs`, allocated across `source` values by weight.

    `weights` is either a mapping, where missing sources default to 0, or a function that receives
    all sources sorted by code point, nulls last. The weights and one total per source are held in
    driver memory. No word is sampled more than `max_epochs` times; a source's shortfall is
    redistributed among the others. Each source supplies exactly its target word count, so its last
    block in an epoch may be partial.

    Null is treated as its own source. Null texts and texts with no words have size 0 and are never
    sampled. Duplicate rows and rows with null IDs are all counted. Long texts span multiple blocks.
    Empty input gives an empty mix. The result is deterministic for the same rows and `seed`,
    regardless of partitioning.
    """
    spark = docs.sparkSession
    source = col("source").cast("string").alias("source")
    rows = docs.select("doc_id", source, _row_key().alias("identity"), "text")
    doc_sizes = materialize(add_columns(rows, _count_words, "size long").drop("text"))

    totals = dict(doc_sizes.groupBy("source").sum("size").collect())
    sources = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in sources]
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    targets = capped_targets(sizes, source_weights, volume, max_epochs)
    columns = {
        "name": pa.array(sources, pa.string()),
        "stream": pa.array(range(len(sources)), pa.int32()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
    }
    streams = spark.createDataFrame(pa.table(columns))
    with_streams = doc_sizes.join(
        broadcast_if_small(streams), col("source").eqNullSafe(col("name"))
    )
    layout = materialize(
        _assign_offsets(with_streams.drop("name"), doc_sizes.count(), seed)
    )

    target_words = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    slots = map_batches(
        spark.range(schedule.shard_count()),
        lambda batches: (
            schedule.slots(shard) for batch in batches for shard in batch[0].to_pylist()
        ),
        "shard long, slot int, stream int, epoch int, block long, length long",
    )
    # Materialize the slots to get accurate size statistics. Otherwise Spark estimates their size
    # from the shard count and broadcasts them however large they are.
    return Mix(
        docs, layout, _split_into_block_spans(layout, materialize(slots), block_words)
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate `volume * sum(sizes)` by weight, redistributing any excess over `max_epochs * size`."""
    if len(weights) != len(sizes) or min(*weights, volume, max_epochs) < 0:
        raise ValueError(
            "Each source needs a weight; no weight, volume or limit may be negative."
        )
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        uncapped_target = remaining_words * nonzero_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= nonzero_weights[source]
    return targets


@dataclass(frozen=True)
class Schedule:
    """Block-to-slot assignment, given each source's word count (`sizes`) and target (`wanted`)."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def quotas(self) -> np.ndarray:
        """Return the total number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def shard_count(self) -> int:
        return -(-int(self.quotas().sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count before `shard` and within it.

        Quotas are split recursively between the two halves of the shard range by seeded multinomial
        sampling, so each shard computes its counts independently and the counts sum to the quotas.
        """
        low = 0
        high = self.shard_count()
        counts = self.quotas()
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = np.zeros_like(counts)
            while (
                unfilled_slots := (middle - low) * self.shard_blocks
                - lower_counts.sum()
            ):
                remaining = counts - lower_counts
                lower_counts += np.minimum(
                    rng.multinomial(unfilled_slots, remaining / remaining.sum()),
                    remaining,
                )
            if shard < middle:
                high, counts = middle, lower_counts
            else:
                low = middle
                counts = counts - lower_counts
                preceding_counts = preceding_counts + lower_counts
        return preceding_counts, counts

    def slots(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return the shard, slot, source, epoch, block and word count for each slot in `shard`."""
        preceding_counts, counts = self.counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, epoch_positions = np.divmod(
            concat_ranges(preceding_counts, counts), self._blocks(sizes)
        )
        epoch_words = np.minimum(sizes, self.wanted[sources] - epochs * sizes)
        lengths = np.minimum(
            self.block_words, epoch_words - epoch_positions * self.block_words
        )

        keys = splitmix64(splitmix64(sources << 32 | epochs) + np.uint64(self.seed))
        blocks = permute(epoch_positions, sizes // self.block_words, keys)
        slots = np.random.default_rng([self.seed, shard]).permutation(len(sources))
        return np.full(len(sources), shard), slots, sources, epochs, blocks, lengths

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`, unless it is out of range.

    Uses cycle walking: a Feistel network over the next power of four is applied repeatedly until
    the result is in range.
    """
    result = indexes.copy()
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    pending = np.flatnonzero(indexes < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(_FEISTEL_STEPS):
            key = splitmix64(key).view(np.int64)
            left, right = right, left ^ (splitmix64(right ^ key).view(np.int64) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def _row_key() -> Column:
    """Build a row's join key. Fields are nullable, as in a stored struct, so joins need no cast."""
    content_hash = xxhash64("source", lit(0), "text")
    return struct("doc_id", content_hash).cast("struct<doc_id: long, content: long>")


def _assign_offsets(rows: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add each row's word `offset` within its stream, or null if the row has no words.

    Each stream is partitioned into sections by the leading bits of the ordering hash. Prefix sums
    run within each section and only section totals are combined, so a large source is never
    processed in a single window partition.
    """
    num_sections = max(
        task_count(rows.sparkSession), math.ceil(row_count / _DOCUMENTS_PER_SECTION)
    )
    deduplicated = materialize(
        rows.groupBy(rows.columns)
        .agg(count("*").alias("copies"), F.sum("size").alias("words"))
        .withColumn("order", xxhash64("identity", lit(seed)))
        .withColumn("section", shiftright("order", 64 - num_sections.bit_length()))
    )

    def sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("words").over(window) - col("words")

    section_keys = ["stream", "section"]
    totals = deduplicated.groupBy(section_keys).agg(F.sum("words").alias("words"))
    section_offsets = materialize(
        totals.select(
            *section_keys, sum_preceding_words(["stream"], "section").alias("base")
        )
    )
    with_offsets = look_up(deduplicated, section_offsets, section_keys).withColumn(
        "first", col("base") + sum_preceding_words(section_keys, "order", "identity")
    )
    offset = when(col("size") > 0, col("first") + col("copy") * col("size"))
    return _explode_copies(with_offsets).select(*rows.columns, offset.alias("offset"))


def _explode_copies(rows: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Explode each row into `copies` rows indexed by `copy`, in two stages to avoid task skew."""
    last_copy = col("copies") - 1
    chunks = rows.withColumn(
        "lot", explode(sequence(lit(0), last_copy, lit(chunk_size)))
    )
    copy_indexes = sequence("lot", least(col("lot") + chunk_size - 1, last_copy))
    return chunks.hint("rebalance", "first", "lot").withColumn(
        "copy", explode(copy_indexes)
    )


def _split_into_block_spans(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    block_indexes = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = layout.withColumn("block", explode(block_indexes))
    block_start = col("block") * block_words - col("offset")
    start = greatest(block_start, lit(0)).alias("start")
    end = least(block_start + col("length"), "size").alias("end")
    return (
        doc_blocks.join(slots, ["stream", "block"])
        .select("shard", "slot", "stream", "epoch", "identity", "offset", start, end)
        .filter(col("start") < col("end"))
    )


def _count_words(texts: pa.Array) -> list[list[int]]:
    return [[len(text.split()) for text in texts.to_pylist()]]


def _keep_span_words(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return [
        [
            keep_words(text, spans_to_mask(doc_spans, len(text.split())))
            for text, doc_spans in pairs
        ]
    ]


def _extract_span_texts(texts: pa.Array, spans: pa.Array) -> list[list[list[bytes]]]:
    pairs = zip(map(bytes.split, texts.to_pylist()), spans.to_pylist())
    return [
        [
            [b" ".join(words[s["start"] : s["end"]]) for s in doc_spans]
            for words, doc_spans in pairs
        ]
    ]
