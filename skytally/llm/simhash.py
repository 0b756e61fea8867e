"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Split 64 bits into `d + r` blocks. Two fingerprints within Hamming distance `d` then match on `r`
whole blocks, so joining on each combination of `r` blocks finds every near-duplicate pair (Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007). `r` grows with the
corpus to limit random collisions; it does not affect the result.

Fingerprints are deduplicated before the join. Buckets skewed by near duplicates are split into
tiles that are compared in separate tasks, and each task emits a spanning forest instead of all
matching pairs. Not every pair of tiles is compared: a few tiles are enough to connect most of a
large cluster, and only fingerprints outside it advance to the next round (based on Sutton,
Ben-Nun and Barak, "Optimizing parallel graph connectivity computation via subgraph sampling").
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from skytally.llm.components import component_labels, roots, contract_to_stars
from skytally.llm.tasks import add_columns, map_batches, task_count, temp_column_name
from skytally.llm.words import shingles
from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.runtime import materialize

BITS = 64
SHINGLE_SEED = 42

# Blocking keys are sized so that a bucket holds at most about this many unrelated fingerprints.
_RANDOM_COLLISION_BUCKET_SIZE = 128
_SHINGLE_BATCH_SIZE = 1 << 14
# The first round compares a whole bucket with these tiles. Each later round multiplies the upper
# bound of the tile range by the growth factor.
_FIRST_ROUND = range(4)
_ROUND_GROWTH_FACTOR = 8
# Number of tiles from each side of the join that share one join key.
_TILES_PER_KEY = 8


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest `doc_id` in the connected component. Null and blank texts get fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. `component_id` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives empty output.
    """
    members = _with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    groups = _component_representatives(members, "doc_id", max_distance).toDF(
        "fingerprint", "component_id"
    )
    return look_up(members, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept (nulls last). Ties are broken by a hash of the text.
    """
    # Nullable fields match the stored struct, so the join key needs no cast and the texts are
    # shuffled only once.
    key_type = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"
    doc_key = struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(key_type)
    key_col = temp_column_name()
    members = _with_fingerprints(
        docs.select(doc_key.alias(key_col), "text"), shingle_words
    )
    representatives = (
        _component_representatives(members, key_col, max_distance)
        .select(col("leader").alias(key_col))
        .distinct()
    )
    distinct_docs = docs.withColumn(key_col, doc_key).dropDuplicates([key_col])
    return distinct_docs.join(representatives, key_col, "left_semi").drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long: the bits set in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    phrases = map(b" ".join, shingles(words, min(shingle_words, len(words))))
    digests = map(xxh64_digest, phrases, repeat(SHINGLE_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return bit masks (signed longs) such that each near-duplicate pair matches under some mask."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    for n_blocks in range(max_distance + 1, BITS + 1):
        key_bits = BITS * (n_blocks - max_distance) // n_blocks
        if fingerprint_count <= _RANDOM_COLLISION_BUCKET_SIZE << key_bits:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [
        sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return edges (`source`, `target`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    masks = block_masks(fingerprints.count(), max_distance)
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    bucketed = fingerprints.select("fingerprint", explode(array(*keys)).alias("bucket"))
    tiles = materialize(
        _split_into_tiles(bucketed, tile_size).filter("tiles > 1 OR size(members) > 1")
    )
    tile_range = _FIRST_ROUND
    all_tiles = tiles.withColumn("partners", col("tiles"))
    edges = _meet(all_tiles, all_tiles, tile_range, max_distance)

    member = explode("members").alias("fingerprint")
    pending = all_tiles.filter(col("tile") >= tile_range.stop).select(
        "bucket", "partners", member
    )
    # Each bucket's anchor is fixed across rounds. For any near-duplicate pair, either both end up
    # connected to the anchor, or one stays pending and is compared with every tile.
    anchors = None
    while not pending.isEmpty():
        labels = component_labels(edges)
        labelled = look_up(pending, labels.toDF("fingerprint", "label"), "fingerprint")
        anchors = _select_bucket_anchors(labelled) if anchors is None else anchors
        resolved = materialize(
            look_up(anchors, labels, "node").select("bucket", "label")
        )
        unresolved = labelled.join(
            broadcast_if_small(resolved), resolved.columns, "left_anti"
        )
        pending = materialize(unresolved.drop("label"))

        tile_range = range(tile_range.stop, tile_range.stop * _ROUND_GROWTH_FACTOR)
        probe_tiles = materialize(_split_into_tiles(pending, tile_size))
        probe_counts = probe_tiles.select(
            "bucket", col("tiles").alias("partners")
        ).distinct()
        candidate_tiles = tiles.join(broadcast_if_small(probe_counts), "bucket")
        previous_edges = labels.filter("node != label").toDF(*edges.columns)
        edges = previous_edges.union(
            _meet(probe_tiles, candidate_tiles, tile_range, max_distance)
        )
        pending = pending.filter(col("partners") > tile_range.stop)
    return edges


def _split_into_tiles(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each `bucket` into `tiles` lists of `members`, indexed by `tile`."""
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tile = pmod(xxhash64("fingerprint", "bucket"), col("tiles")).alias("tile")
    return (
        look_up(bucketed, materialize(tile_counts.filter("tiles > 1")), "bucket")
        .fillna(1, ["tiles"])
        .groupBy(*bucketed.drop("fingerprint").columns, "tiles", tile)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _select_bucket_anchors(labelled: DataFrame) -> DataFrame:
    """Select an anchor `node` for each `bucket` from the component with the most members in it."""
    sizes = labelled.filter("label IS NOT NULL").groupBy("bucket", "label").count()
    return materialize(
        sizes.groupBy("bucket").agg(max_by("label", "count").alias("node"))
    )


def _meet(
    visitors: DataFrame, hosts: DataFrame, turn: range, max_distance: int
) -> DataFrame:
    """Compare probe tiles (`visitors`) with candidate tiles (`hosts`) per bucket and return edges.

    Only candidate tiles whose index is in `turn` are compared. On each side, `partners` is the
    bucket's tile count on the other side.
    """

    def tile_group(tile: Column) -> Column:
        return floor(tile / _TILES_PER_KEY)

    def explode_tile_groups(start: int, stop: Column) -> Column:
        return explode(sequence(tile_group(lit(start)), tile_group(stop - 1)))

    probes = visitors.select(
        "bucket",
        tile_group(col("tile")).alias("row"),
        explode_tile_groups(turn.start, least("partners", lit(turn.stop))).alias(
            "column"
        ),
        col("members").alias("visitors"),
    )
    candidates = hosts.filter(col("tile").between(turn[0], turn[-1])).select(
        "bucket",
        explode_tile_groups(0, col("partners")).alias("row"),
        tile_group(col("tile")).alias("column"),
        "members",
    )
    # The shuffle spreads skewed buckets across tasks. Cost depends on the comparisons rather than
    # the data size, so avoid broadcasting either side or coalescing small partitions.
    join_keys = ["bucket", "row", "column"]
    n_partitions = task_count(hosts.sparkSession)
    probes, candidates = (
        df.repartition(n_partitions, *join_keys) for df in (probes, candidates)
    )
    pairs = probes.join(candidates.hint("merge"), join_keys)
    verify = partial(_verify_candidates, max_distance=max_distance)
    edges = map_batches(
        pairs.select("visitors", "members"), verify, "source long, target long"
    )
    return edges.filter("source != target")


def _verify_candidates(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    def iter_spanning_forests() -> Iterator[np.ndarray]:
        for batch in meetings:
            for left, right in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch)
            ):
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                matches = np.flatnonzero((distances <= max_distance) & (distances > 0))
                if len(matches):
                    rows, columns = np.divmod(matches, len(right))
                    nodes = np.concatenate([left, right])
                    root_nodes = nodes[
                        roots(np.stack([rows, len(left) + columns]), len(nodes))
                    ]
                    yield np.stack([nodes, root_nodes])[:, nodes != root_nodes]

    return contract_to_stars(iter_spanning_forests())


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return materialize(
        add_columns(docs, compute_fingerprints, "fingerprint long").drop("text")
    )


def _component_representatives(
    members: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its component's minimum of column `name`, as `leader`."""
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min(name).alias("first"))
    )
    edges = find_near_duplicate_links(distinct.select("fingerprint"), max_distance)
    labels = component_labels(edges).toDF("fingerprint", "label")
    labelled = look_up(distinct, labels, "fingerprint")
    components = labelled.filter("label IS NOT NULL").groupBy("label")
    joined = look_up(
        labelled, materialize(components.agg(F.min("first").alias("least"))), "label"
    )
    return materialize(
        joined.select("fingerprint", coalesce("least", "first").alias("leader"))
    )
