"""Test WARC archives and the replica fixity audit, using synthetic pages and simulated corruption."""

import gzip
import io
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm.fixity import audit_replicas, build_trees
from skytally.llm.warc import (
    format_record,
    read_archives,
    iter_segments,
    write_archives,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.llm.frames import frame

RECORD_TIMESTAMP = datetime(2024, 1, 1)
PAGE_SCHEMA = "url string, html string"
UNCOMPRESSED_RECORDS = [
    format_record(
        b"http://a/%d" % n, generate_text(30, n).encode(), RECORD_TIMESTAMP, ""
    )
    for n in range(60)
]
COMPRESSED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def write_replicas(root: Path, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, archives in replicas.items():
        (root / replica / "deep").mkdir(parents=True)
        for name, records in archives.items():
            (root / replica / name).write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@given(
    st.sampled_from([UNCOMPRESSED_RECORDS[:4], COMPRESSED_RECORDS[:4]]),
    st.integers(0, 10**6),
)
def test_segments_cover_corrupted_archive_and_lose_at_most_one_record(records, offset):
    data = b"".join(records)
    archive = io.BytesIO(corrupt_byte(data, offset % len(data)))
    split_bytes = 50 + offset % 999
    segments = list(iter_segments(archive))
    splits = [
        range(start, start + split_bytes) for start in range(0, len(data), split_bytes)
    ]
    assert [
        segment for split in splits for segment in iter_segments(archive, split)
    ] == segments
    assert [segment.length for segment in segments] == list(map(len, records))
    assert sum(segment.record is None for segment in segments) <= 1


def test_edge_case_pages_round_trip_through_identical_replicas(spark, tmp_path):
    long_text = generate_text(100_000, 0)
    nested_record = UNCOMPRESSED_RECORDS[0].decode()
    rows = [
        ("http://a/ é\r\n", ""),
        (None, None),
        ("b", long_text),
        *[("c", nested_record)] * 2,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, PAGE_SCHEMA), "archive", "bytes"
    )
    replicas = {name: str(tmp_path / f"{name} copy") for name in ("one", "two")}
    manifest = write_archives(
        pages_df, list(replicas.values()), RECORD_TIMESTAMP, archive_bytes=600
    ).collect()
    assert len(manifest) > 2 and sum(row.records for row in manifest) == 5
    assert (
        gzip.open(Path(replicas["one"], manifest[0].archive))
        .read()
        .startswith(b"WARC/1.1\r\n")
    )

    records_df = read_archives(spark, replicas["two"]).selectExpr(
        "url", "string(block)"
    )
    assert_rows_equal(
        records_df, [("http://a/%20%C3%A9%0D%0A", ""), ("about:blank", ""), *rows[2:]]
    )
    trees = build_trees(spark, replicas)
    assert len({row.digest for row in trees.roots().collect()}) == 1
    assert list(trees.descend()) == trees.findings().collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages_df, [replicas["one"]], RECORD_TIMESTAMP)


@pytest.mark.parametrize("split_bytes", [8000, 10**9])
def test_traverses_only_corrupted_branch(spark, tmp_path, split_bytes):
    intact = {"a.warc.gz": COMPRESSED_RECORDS, "deep/b.warc": UNCOMPRESSED_RECORDS}
    corrupted = {
        **intact,
        "a.warc.gz": [
            *COMPRESSED_RECORDS[:30],
            corrupt_byte(COMPRESSED_RECORDS[30], 99),
            *COMPRESSED_RECORDS[31:],
        ],
    }
    trees = build_trees(
        spark,
        write_replicas(tmp_path, one=intact, two=corrupted),
        (8000, 2000),
        split_bytes,
    )
    assert [level.count() for level in trees.descend()] == [2] * 6

    location = (
        "two",
        "a.warc.gz",
        sum(map(len, COMPRESSED_RECORDS[:30])),
        len(COMPRESSED_RECORDS[30]),
    )
    expected = [
        (*location, "unreadable", None, None),
        (*location, "missing", "http://a/30", "one"),
    ]
    assert_rows_equal(trees.findings().drop("record_id"), expected)


def test_audit_classifies_each_corruption_type(spark, tmp_path):
    a, b, c = UNCOMPRESSED_RECORDS[:3]
    tampered = b.replace(b"2024-01-01", b"1999-01-01")
    intact = {name: [a, b, c] for name in ("cut.warc", "forged.warc", "shifted.warc")}
    intact |= {"twice.warc": [a, a], "tied.warc": [b]}
    corrupted = {
        "cut.warc": [a, b[:100]],
        "forged.warc": [a, tampered, c],
        "shifted.warc": [a, b, b"junk", c],
        "twice.warc": [a],
        "tied.warc": [],
    }
    replicas = write_replicas(
        tmp_path, x=intact, y={**intact, "tied.warc": [tampered]}, z=corrupted
    )
    _, b_offset, c_offset = accumulate(map(len, [b"", a, b]))
    assert_rows_equal(
        audit_replicas(spark, replicas).drop("length", "record_id", "url"),
        [
            ("z", "cut.warc", b_offset, "unreadable", None),
            ("z", "cut.warc", b_offset, "missing", "x"),
            ("z", "cut.warc", c_offset, "missing", "x"),
            ("z", "forged.warc", b_offset, "altered", "x"),
            ("z", "shifted.warc", c_offset, "unreadable", None),
            ("z", "shifted.warc", c_offset + 4, "moved", "x"),
            ("z", "twice.warc", b_offset, "missing", "x"),
            ("x", "tied.warc", 0, "altered", None),
            ("y", "tied.warc", 0, "altered", None),
            ("z", "tied.warc", 0, "missing", None),
        ],
    )


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in ("one", "two")}
    assert (
        write_archives(
            frame(spark, [], PAGE_SCHEMA), list(replicas.values()), RECORD_TIMESTAMP
        ).collect()
        == []
    )
    assert audit_replicas(spark, replicas).collect() == []
