"""Fixity audit of replicated web archives using Merkle trees.

    root -> archive buckets -> archives -> wide offset ranges -> narrow ranges -> records

A record's hash covers its stored bytes, and every other hash covers its children in order. Ranges
have fixed offsets, so a corrupted record boundary affects only the range that contains it. Each
replica is read once to build its tree. The audit then compares the roots and, at each depth, checks
only the children of nodes that differ between replicas.
"""

import hashlib
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    get,
    lit,
    lower,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from skytally.llm.warc import SPLIT_BYTES, Segment, map_archives
from skytally.operators.lookup import semi_join
from skytally.runtime import materialize, new_scratch_path

RANGE_BYTES = (16 << 20, 128 << 10)

_ARCHIVE_BUCKETS = 4096
_NODE_SCHEMA = "depth int, node string, parent string, digest binary"
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, url string"
)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for `replicas`, stored as one node DataFrame per depth, from roots to records."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> DataFrame:
        """Return the root `digest` of each non-empty `replica`. Byte-identical replicas match."""
        return self.levels[0].select("replica", lower(F.hex("digest")).alias("digest"))

    def descend(self) -> Iterator[DataFrame]:
        """Yield the mismatched nodes at each depth, stopping at the first depth with none."""
        mismatched = None
        for nodes in self.levels:
            if mismatched is not None:
                nodes = semi_join(nodes, mismatched.toDF("parent"))
            differs = (count("*") < len(self.replicas)) | (
                F.min("digest") != F.max("digest")
            )
            comparison = nodes.groupBy("node").agg(differs.alias("differs"))
            mismatched = materialize(comparison.filter("differs").select("node"))
            if mismatched.isEmpty():
                return
            yield semi_join(nodes, mismatched)

    def findings(self) -> DataFrame:
        """Return the record-level mismatches. See `audit_replicas` for the output schema."""
        mismatches = list(self.descend())
        records = (
            mismatches[-1]
            if len(mismatches) == len(self.levels)
            else self.levels[-1].limit(0)
        )
        return _classify_mismatches(records, self.replicas)


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Return the differences between the archives in the `replicas` directories, if any.

    Output columns are `replica`, `archive`, `offset`, `length`, `problem`, `record_id`, `url` and
    `repair_from` (a replica with a good copy). `problem` is one of:

    - 'unreadable': bytes that do not form a valid record; the last three columns are null.
    - 'missing': a record absent from this replica but present in another at the given offset.
    - 'altered' or 'moved': a valid record whose bytes or offset are not shared by a majority of its
      copies. On a tie, every copy is reported and `repair_from` is null for altered records.

    Records with duplicate IDs are matched in offset order. An empty file is treated as absent, and
    an empty directory as missing every record. Corruption common to all replicas is visible only
    through `read_archives`.
    """
    return build_trees(spark, replicas, range_bytes).findings()


def build_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> MerkleTrees:
    """Build each replica's Merkle tree, with one range level per `range_bytes` entry, widest first."""
    if len(replicas) < 2:
        raise ValueError("An audit compares at least two replicas.")
    build_nodes = partial(_build_range_trees, range_bytes=range_bytes)
    schema = f"{_NODE_SCHEMA}, {_RECORD_SCHEMA}"
    aligned_split_bytes = max(split_bytes // range_bytes[0], 1) * range_bytes[0]

    def hash_replica(name: str) -> DataFrame:
        nodes = map_archives(
            spark, replicas[name], build_nodes, schema, aligned_split_bytes
        )
        return nodes.withColumn("replica", lit(name))

    nodes, scratch_path = reduce(
        DataFrame.union, map(hash_replica, replicas)
    ), new_scratch_path(spark, "merkle")
    nodes.write.partitionBy("depth").parquet(scratch_path)
    nodes = spark.read.schema(nodes.schema).parquet(scratch_path)
    levels = [
        nodes.filter(col("depth") == depth) for depth in range(len(range_bytes) + 1)
    ]

    archives = _build_parent_nodes(levels[0], under=crc32("node") % _ARCHIVE_BUCKETS)
    buckets = _build_parent_nodes(archives, under=lit("root"))
    roots = _build_parent_nodes(buckets, under=lit(None))
    return MerkleTrees(list(replicas), [roots, buckets, archives, *levels])


def _build_range_trees(
    archive: str, part: range, segments: Iterator[Segment], range_bytes: Sequence[int]
) -> Iterator[tuple]:
    """Yield the tree nodes for one archive split in post-order, in a single streaming pass."""

    def build_subtree(
        range_segments: Iterator[Segment], depth: int, parent: str
    ) -> Generator[tuple, None, bytes]:
        def get_range_index(segment: Segment) -> int:
            return min(segment.offset, part[-1]) // range_bytes[depth]

        hasher = hashlib.sha256()
        if depth < len(range_bytes):
            for index, group in groupby(range_segments, get_range_index):
                digest = yield from build_subtree(group, depth + 1, f"{parent}/{index}")
                yield depth, f"{parent}/{index}", parent, digest, archive, None, None, None, None
                hasher.update(index.to_bytes(8) + digest)
        else:
            for segment in range_segments:
                offset, length, digest, _ = segment
                headers = map(segment.header, ("warc-record-id", "warc-target-uri"))
                yield depth, f"{parent}/{offset}", parent, digest, archive, offset, length, *headers
                hasher.update(offset.to_bytes(8) + digest)
        return hasher.digest()

    return build_subtree(segments, 0, archive)


def _build_parent_nodes(nodes: DataFrame, under: Column) -> DataFrame:
    children = array_sort(collect_list(concat_ws(" ", "node", F.hex("digest"))))
    digest = unhex(sha2(array_join(children, "\n"), 256)).alias("digest")
    parents = (
        nodes.groupBy("replica", "parent")
        .agg(digest)
        .withColumnRenamed("parent", "node")
    )
    return materialize(parents.withColumn("parent", under.cast("string")))


def _classify_mismatches(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify each mismatched record by comparing its copies (at most one per replica)."""
    copies = col("copies")
    replica_copy = col("own")
    replica = col("replica")

    def has_majority(copy: Column, field: str) -> Column:
        matching_copies = F.filter(copies, lambda other: other[field] == copy[field])
        return 2 * size(matching_copies) > size(copies)

    occurrence_window = Window.partitionBy("archive", "record_id", "replica").orderBy(
        "offset"
    )
    detail_cols = ("offset", "length", "url")
    problem = (
        when(replica_copy.isNull(), "missing")
        .when(~has_majority(replica_copy, "digest"), "altered")
        .when(~has_majority(replica_copy, "offset"), "moved")
    )
    classified = (
        records.filter("record_id IS NOT NULL")
        .withColumn("turn", row_number().over(occurrence_window))
        .groupBy("archive", "record_id", "turn")
        .agg(
            array_sort(collect_list(struct("replica", "digest", *detail_cols))).alias(
                "copies"
            )
        )
        .withColumn(
            "good", get(F.filter(copies, lambda copy: has_majority(copy, "digest")), 0)
        )
        .withColumn("replica", explode(lit(list(replicas))))
        .withColumn(
            "own", get(F.filter(copies, lambda copy: copy.replica == replica), 0)
        )
        .withColumns(
            {
                name: coalesce(replica_copy, "good", copies[0])[name]
                for name in detail_cols
            }
        )
        .withColumns({"problem": problem, "repair_from": col("good.replica")})
        .filter("problem IS NOT NULL")
    )
    unreadable = records.filter("record_id IS NULL").withColumn(
        "problem", lit("unreadable")
    )
    return classified.unionByName(unreadable, allowMissingColumns=True).select(
        "replica",
        "archive",
        "offset",
        "length",
        "problem",
        "record_id",
        "url",
        "repair_from",
    )
