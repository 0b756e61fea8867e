"""Exact substring deduplication using super-k-mer partitioning.

A window is `k` consecutive words, and its minimiser is its n-gram with the smallest hash. Identical
windows have the same minimiser, so they land in the same bucket. Consecutive windows usually share
a minimiser and are shuffled as one string, a super-k-mer, so each word is shuffled about three
times instead of `k` times. Each bucket expands the windows and sorts their raw bytes, so hash
collisions cannot cause false matches (based on Deorowicz et al., "KMC 2", Bioinformatics 2015).

Skew is limited in two ways. Super-k-mers are deduplicated map-side, so only the earliest occurrence
is shuffled. Windows with a very common minimiser are partitioned individually, by the hash of the
whole window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from skytally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    sliding_argmin,
    is_run_start,
)
from skytally.llm.sieve import look_up_sparse
from skytally.llm.tasks import (
    SLICE_BYTES,
    add_columns,
    apply_preserving_columns,
    map_batches,
    task_count,
    text_bytes,
    text_slices,
    temp_column_name,
)
from skytally.llm.words import Words, spans_to_mask, keep_words
from skytally.runtime import materialize

# Location of a word span. The text hash distinguishes documents that share an id.
_SPAN_FIELDS = [("doc", "i8"), ("text_hash", "i8"), ("start", "i4"), ("length", "i4")]
_LOCATION_DTYPE = np.dtype([("bucket", "i4"), ("key", "u4"), *_SPAN_FIELDS])
_WORD_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Bytes of super-k-mers that a task buffers before deduplicating them.
_GATHER_BYTES = 24 << 20
_BUCKETS_PER_TASK = 16
# Fraction of documents sampled to find common minimisers. Affects partitioning, never results.
_SAMPLE_FRACTION = 0.02
_MAX_COMMON_MINIMISERS = 1 << 20


def remove_repeats(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 4,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the document. Windows are
    matched against the original input, not the partly deduplicated text. Every row is returned with
    its original `n_words`, `n_removed` and the `removed` word spans (zero-based `start`, exclusive
    `end`). Texts with nothing to remove are unchanged, including those that are null, empty or
    shorter than a window; the others keep the whitespace after each retained word. Rows with the
    same id and text count as one document and get the same result. Different texts that share an id
    are ordered by hash. Empty input gives empty output.

    One bucket is created per `bucket_bytes` of text, and each task holds one bucket at a time.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
        "doc"
    )
    text_hash = xxhash64("text").alias("text_hash")
    texts = docs.select(doc_id, text_hash, text_bytes().alias("text"))
    spans = _find_repeated_spans(
        texts, window_words, min(minimiser_words, window_words), bucket_bytes
    )

    span = struct("start", (col("start") + col("length")).alias("end"))
    key_col = temp_column_name()
    spans_col = temp_column_name()
    text_col = temp_column_name()
    per_doc = spans.groupBy(struct("doc", "text_hash").alias(key_col))
    unmerged = per_doc.agg(sort_array(collect_set(span)).alias(spans_col))
    merged = add_columns(
        unmerged, _merge_spans, f"{spans_col} {_WORD_SPANS_TYPE}", col(spans_col)
    )

    keyed = docs.withColumn(key_col, struct(doc_id, text_hash))
    docs_with_spans = look_up_sparse(keyed, materialize(merged), key_col)
    removed = coalesce(spans_col, array())
    schema = f"{text_col} binary, n_words long, n_removed long"
    deduped = add_columns(docs_with_spans, _remove_spans, schema, text_bytes(), removed)
    text = coalesce(col(text_col).cast("string"), "text")
    return deduped.withColumns({"text": text, "removed": removed}).drop(
        key_col, spans_col, text_col
    )


def deduplicate_substrings(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Apply `remove_repeats`, keeping the input columns and dropping rows that lose every word."""
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return apply_preserving_columns(
        docs, lambda df: remove_repeats(df, window_words).filter(should_keep)
    )


@dataclass(frozen=True)
class _Stretches:
    """A batch of text segments, each with its bucket, key and location in the corpus."""

    places: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, places: np.ndarray, texts: Iterable[bytes]) -> "_Stretches":
        return cls(places, pa.array(texts, pa.large_binary(), size=len(places)))

    @classmethod
    def drain(cls, chunks: list["_Stretches"]) -> "_Stretches":
        """Concatenate `chunks`, clearing the list to free their memory."""
        places, texts = zip(*((chunk.places, chunk.texts) for chunk in chunks))
        chunks.clear()
        return cls(np.concatenate(places), pa.concat_arrays(texts))

    def take(self, indices: np.ndarray) -> "_Stretches":
        return _Stretches(self.places[indices], self.texts.take(indices))

    def settle(self) -> tuple["_Stretches", np.ndarray]:
        """Return first occurrences, sorted by bucket and key, and the locations of duplicates."""
        partition_keys = {name: self.places[name] for name in ("bucket", "key")}
        position = {name: self.places[name] for name in ("doc", "text_hash", "start")}
        batch = pa.record_batch({**partition_keys, "text": self.texts, **position})
        sort_keys = [(name, "ascending") for name in batch.schema.names]
        ordered = self.take(pc.sort_indices(batch, sort_keys=sort_keys).to_numpy())
        is_first = np.ones(len(batch), bool)
        is_first[1:] = pc.not_equal(ordered.texts[1:], ordered.texts[:-1])
        is_duplicate = ~is_first & is_run_start(ordered.places)
        return ordered.take(np.flatnonzero(is_first)), ordered.places[is_duplicate]


@dataclass(frozen=True)
class _MinimiserPartitioner:
    """Splits texts into super-k-mers and assigns each a bucket and a key within that bucket."""

    window_words: int
    minimiser_words: int
    buckets: int
    common_minimisers: np.ndarray = field(
        default_factory=lambda: np.empty(0, np.uint64)
    )

    def runs(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each super-k-mer's text index, first word index, word count and partition hash."""
        text_indices, starts = words.windows(self.window_words)
        ngram_starts = np.arange(len(words) - self.minimiser_words + 1)
        hashes = words.hashes(ngram_starts, self.minimiser_words)
        min_indices = sliding_argmin(
            hashes, self.window_words - self.minimiser_words + 1
        )[starts]
        partition_hashes = hashes[min_indices]
        is_boundary = is_run_start(min_indices)
        if len(self.common_minimisers):
            positions = np.searchsorted(self.common_minimisers, partition_hashes)
            is_common = (
                self.common_minimisers.take(positions, mode="clip") == partition_hashes
            )
            partition_hashes[is_common] = words.hashes(
                starts[is_common], self.window_words
            )
            is_boundary |= is_common
        run_starts = np.flatnonzero(is_boundary)
        lengths = np.diff(run_starts, append=len(starts)) + self.window_words - 1
        return (
            text_indices[run_starts],
            starts[run_starts],
            lengths,
            partition_hashes[run_starts],
        )

    def super_k_mers(self, docs: pa.RecordBatch) -> _Stretches:
        words = Words(docs["text"].to_pylist())
        text_indices, starts, lengths, partition_hashes = self.runs(words)
        locations = np.empty(len(text_indices), _LOCATION_DTYPE)
        locations["key"], locations["bucket"] = np.divmod(
            partition_hashes, np.uint64(self.buckets)
        )
        locations["start"], locations["length"] = (
            starts - words.firsts[text_indices],
            lengths,
        )
        for name in ("doc", "text_hash"):
            locations[name] = docs[name].to_numpy()[text_indices]
        return _Stretches.of(locations, words.phrases(starts, lengths))


def _find_repeated_spans(
    texts: DataFrame, window_words: int, minimiser_words: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover every window with an earlier occurrence."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = max(
        task_count(spark), math.ceil(total_bytes / bucket_bytes / _BUCKETS_PER_TASK)
    )
    n_buckets = n_partitions * max(
        1, math.ceil(total_bytes / bucket_bytes / n_partitions)
    )
    router = _MinimiserPartitioner(window_words, minimiser_words, n_buckets)
    router = replace(router, common_minimisers=_find_common_minimisers(texts, router))

    # Sort so that a retried task finds the same duplicates and emits the same shuffle blocks.
    sorted_texts = texts.sortWithinPartitions("doc", "text_hash")
    emit_blocks = partial(
        _emit_shuffle_blocks, router=spark.sparkContext.broadcast(router)
    )
    blocks = map_batches(
        sorted_texts, emit_blocks, "bucket int, places binary, texts binary"
    )
    return map_batches(
        blocks.repartitionById(n_partitions, "bucket").sortWithinPartitions("bucket"),
        partial(_search_buckets, window_words=window_words),
        "doc long, text_hash long, start int, length int",
    )


def _find_common_minimisers(
    texts: DataFrame, router: _MinimiserPartitioner
) -> np.ndarray:
    """Return the sorted hashes of minimisers that would each fill more than half a bucket."""

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for docs in _slice_batches(batches):
            *_, partition_hashes = router.runs(Words(docs["text"].to_pylist()))
            yield [partition_hashes.view(np.int64)]

    sampled = map_batches(
        texts.select("text").sample(_SAMPLE_FRACTION, 0),
        extract_minimisers,
        "hash long",
    )
    counts = materialize(sampled.groupBy("hash").count())
    skew_threshold = counts.agg(F.sum("count") / router.buckets / 2).scalar()
    common = counts.filter(col("count") > greatest(skew_threshold, lit(8)))
    most_common = common.orderBy(desc("count"), "hash").limit(_MAX_COMMON_MINIMISERS)
    return np.sort(most_common.toArrow()["hash"].to_numpy().view(np.uint64))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def _emit_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], router: Broadcast
) -> Iterator[zip]:
    """Yield compressed shuffle blocks, one per bucket on each buffer flush.

    A block with null texts holds the locations of duplicates already found map-side.
    """

    def build_blocks(segments: _Stretches) -> Iterator[tuple]:
        unique, duplicates = segments.settle()
        compress = zstandard.ZstdCompressor(level=3).compress
        locations = unique.places
        texts = unique.texts.to_numpy(zero_copy_only=False).tolist()
        offsets = np.flatnonzero(is_run_start(locations["bucket"])).tolist()
        for bucket, (start, stop) in zip(
            locations["bucket"][offsets], pairwise([*offsets, len(locations)])
        ):
            payload = b"\n".join(texts[start:stop])
            yield bucket, compress(_transpose_bytes(locations[start:stop])), compress(
                payload
            )
        arbitrary_bucket = segments.places["key"].sum() % router.value.buckets
        yield int(arbitrary_bucket), compress(
            _transpose_bytes(_merged(duplicates))
        ), None

    buffer: list[_Stretches] = []
    for docs in _slice_batches(batches):
        buffer.append(router.value.super_k_mers(docs))
        if sum(chunk.texts.nbytes for chunk in buffer) >= _GATHER_BYTES:
            yield zip(*build_blocks(_Stretches.drain(buffer)))
    if buffer:
        yield zip(*build_blocks(_Stretches.drain(buffer)))


def _transpose_bytes(places: np.ndarray) -> bytes:
    """Serialize location records grouped by byte position, which improves compression."""
    return (
        np.frombuffer(places.tobytes(), np.uint8)
        .reshape(-1, _LOCATION_DTYPE.itemsize)
        .tobytes("F")
    )


def _untranspose_bytes(transposed: bytes) -> bytes:
    return (
        np.frombuffer(transposed, np.uint8)
        .reshape(_LOCATION_DTYPE.itemsize, -1)
        .tobytes("F")
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[list]:
    blocks = (
        block
        for batch in _slice_batches(batches, "texts")
        for block in batch.to_pylist()
    )
    for _, bucket_blocks in groupby(blocks, lambda block: block["bucket"]):
        for duplicates in map(_merged, _search_bucket(bucket_blocks, window_words)):
            yield [duplicates[name] for name, _ in _SPAN_FIELDS]


def _search_bucket(blocks: Iterator[dict], window_words: int) -> Iterator[np.ndarray]:
    """Yield duplicate locations, deduplicating incrementally so only distinct text is retained."""
    decompress = zstandard.ZstdDecompressor().decompress
    locations, texts, size, limit = bytearray(), [], 0, 2 * _GATHER_BYTES

    def drain_buffer() -> _Stretches:
        segments = _Stretches.of(
            np.frombuffer(bytes(locations), _LOCATION_DTYPE), texts
        )
        locations.clear()
        texts.clear()
        return segments

    for block in blocks:
        block_locations = _untranspose_bytes(decompress(block["places"]))
        if block["texts"] is None:
            yield np.frombuffer(block_locations, _LOCATION_DTYPE)
            continue
        payload = decompress(block["texts"])
        locations += block_locations
        texts += payload.split(b"\n")
        if (size := size + len(payload)) >= limit:
            unique, duplicates = drain_buffer().settle()
            locations += unique.places.tobytes()
            texts += unique.texts.to_pylist()
            size = unique.texts.nbytes
            limit = max(limit, 2 * unique.texts.nbytes)
            yield duplicates
    for candidates in _filter_shared_keys(drain_buffer()):
        unique, duplicates = candidates.settle()
        yield np.concatenate(
            [duplicates, _expand_to_windows(unique, window_words).settle()[1]]
        )


def _filter_shared_keys(segments: _Stretches) -> Iterator[_Stretches]:
    """Yield super-k-mers that share a key with another, in batches that never split a key.

    Windows within one super-k-mer are all distinct, since each has the minimiser at another offset.
    """
    order = np.argsort(segments.places["key"])
    starts = np.flatnonzero(is_run_start(segments.places["key"][order]))
    counts = np.diff(starts, append=len(order))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(pc.binary_length(segments.texts).to_numpy()[order])
    for key_slice in slice_by_size(
        offsets[starts + counts] - offsets[starts], SLICE_BYTES
    ):
        yield segments.take(order[concat_ranges(starts[key_slice], counts[key_slice])])


def _expand_to_windows(segments: _Stretches, window_words: int) -> _Stretches:
    words = Words(segments.texts.to_pylist())
    text_indices, starts = words.windows(window_words)
    locations = segments.places[text_indices]
    locations["start"] += starts - words.firsts[text_indices]
    locations["length"] = window_words
    return _Stretches.of(locations, words.phrases(starts, window_words))


def _merged(places: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    places = places[np.lexsort([places["start"], places["text_hash"], places["doc"]])]
    starts = (np.cumsum(is_run_start(places[["doc", "text_hash"]])) << 32) + places[
        "start"
    ]
    max_ends = np.maximum.accumulate(np.concatenate([[0], starts + places["length"]]))
    run_starts = np.flatnonzero(starts > max_ends[:-1])
    merged = places[run_starts]
    merged["length"] = (
        max_ends[np.append(run_starts, len(places))[1:]] - starts[run_starts]
    )
    return merged


def _merge_spans(sorted_spans: pa.Array) -> list[list[list[dict]]]:
    def merge_doc_spans(spans: list[dict]) -> list[dict]:
        merged = spans[:1]
        for span in spans:
            if span["start"] > merged[-1]["end"]:
                merged.append(span)
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        return merged

    return [[merge_doc_spans(spans.as_py()) for spans in sorted_spans]]


def _remove_spans(texts: pa.Array, removed: pa.Array) -> zip:
    """Return each remaining text (None if unchanged) with its original and removed word counts."""

    def remove_from_text(
        text: bytes, spans: list[dict]
    ) -> tuple[bytes | None, int, int]:
        is_removed = spans_to_mask(spans, len(text.split()))
        return (
            keep_words(text, ~is_removed) if spans else None,
            len(is_removed),
            is_removed.sum(),
        )

    return zip(*map(remove_from_text, texts.to_pylist(), removed.to_pylist()))
