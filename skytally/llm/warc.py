"""Replicated writes and corruption-tolerant reads of web archives (WARC, ISO 28500).

An archive is either uncompressed or stores one gzip member per record. Spark lists the archives and
distributes them across tasks, dividing large ones into splits. Tasks stream them through Arrow's
file systems.
"""

import base64
import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from itertools import chain, groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, xxhash64

from skytally.llm.tasks import map_batches, task_count
from skytally.runtime import materialize
from skytally.sources import files

SPLIT_BYTES = 2 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_VERSION_PREFIX))
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 20
_MAX_BLOCK_BYTES = 1 << 31
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes


class Segment(NamedTuple):
    """An archive byte range with its SHA-256 and parsed `record` (None for a corrupt range)."""

    offset: int
    length: int
    digest: bytes
    record: Record | None

    def header(self, name: str) -> str | None:
        return self.record.headers.get(name) if self.record else None


def write_archives(
    pages: DataFrame,
    folders: Sequence[str],
    captured_at: datetime,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each `url` and `html` as a WARC record, replicating the archives across `folders`.

    The folders must not already exist. Returns one row per file with `archive`, `records` and
    `bytes`. A null `html` becomes an empty block, and a null `url` becomes 'about:blank'. Duplicate
    rows get distinct record ids. Empty input produces empty folders. An archive becomes visible
    only when complete, and task retries are idempotent.
    """
    spark = pages.sparkSession
    if existing := [folder for folder in folders if files.exists(spark, folder)]:
        raise FileExistsError(
            f"Archives go to new folders, but these exist: {existing}"
        )
    folders = [files.qualify_path(spark, folder) for folder in folders]
    for file_system, path in map(_resolve_filesystem, folders):
        file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            (url.as_py(), html.as_py())
            for batch in batches
            for url, html in zip(*batch)
        )
        for archive_index, first_row in enumerate(rows):
            name = f"{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
            num_records = size = 0
            with ExitStack() as stack:
                outputs = [
                    stack.enter_context(replacing(folder, name)) for folder in folders
                ]
                for url, html in chain([first_row], rows):
                    record = format_record(
                        url, html, captured_at, f"{name}#{num_records}"
                    )
                    member = gzip.compress(record, compresslevel=6, mtime=0)
                    for output in outputs:
                        output.write(member)
                    num_records, size = num_records + 1, size + len(member)
                    if size >= archive_bytes:
                        break
            yield [name], [num_records], [size]

    content_df = pages.select(
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("html"),
    )
    sorted_df = content_df.sortWithinPartitions(xxhash64("url"), "url", "html")
    return materialize(
        map_batches(
            sorted_df, write_partition, "archive string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all WARC records under `folder`.

    Returns the columns `archive`, `offset`, `length`, `record_id`, `url` and `block`. Each corrupt
    byte range also produces a row, with null `record_id`, `url` and `block`.
    """

    def build_rows(
        archive: str, _: range, segments: Iterator[Segment]
    ) -> Iterator[tuple]:
        for segment in segments:
            header_values = map(segment.header, ("warc-record-id", "warc-target-uri"))
            yield archive, *segment[
                :2
            ], *header_values, segment.record and segment.record.block

    schema = "archive string, offset long, length long, record_id string, url string, block binary"
    return map_archives(spark, folder, build_rows, schema, split_bytes)


def map_archives(
    spark: SparkSession,
    folder: str,
    func: Callable[[str, range, Iterator[Segment]], Iterable[tuple]],
    schema: str,
    split_bytes: int,
) -> DataFrame:
    """Apply `func` to each split of each archive and return the rows it produces.

    `func` receives the archive name, the split's byte range and its segments from `iter_segments`.
    """
    folder = files.qualify_path(spark, folder)
    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files_df.filter("length > 0").select(
        "path", explode(split_starts).alias("start")
    )
    splits = splits.filter("start = 0").union(
        splits.filter("start > 0").repartition(task_count(spark))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            name = split["path"].removeprefix(f"{folder}/")
            byte_range = range(split["start"], split["start"] + split_bytes)
            with open_archive(folder, name) as archive:
                rows = func(name, byte_range, iter_segments(archive, byte_range))
                for _, batch_rows in groupby(
                    rows, lambda _: archive.tell() // _BATCH_BYTES
                ):
                    yield zip(*batch_rows)

    return map_batches(splits, read_partition, schema)


def format_record(
    url: bytes, block: bytes, captured_at: datetime, location: str
) -> bytes:
    """Serialize a resource record, deriving its id from `captured_at`, `location` and `block`."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{captured_at} {location} {digest}")
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html",
        "Content-Length": len(block),
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_END


def iter_segments(
    archive: BinaryIO, byte_range: range = range(sys.maxsize)
) -> Iterator[Segment]:
    """Yield an archive's valid records and the corrupt ranges between them, covering every byte.

    With `byte_range`, yield only the records that start in it and any corrupt range after each. A
    range that starts inside a block containing a nested archive cannot detect the nesting, so it
    also yields the nested records.
    """
    size = archive.seek(0, io.SEEK_END)
    last_end = None if byte_range.start else 0
    offset = byte_range.start
    while offset < size and (last_end is not None or offset in byte_range):
        try:
            record, end = _read_record_at(archive, offset)
        except (ValueError, zlib.error):
            offset = _find_next_record_start(archive, offset + 1)
            continue
        if offset not in byte_range:
            break
        if last_end not in (None, offset):
            yield _build_segment(archive, last_end, offset, None)
        yield _build_segment(archive, offset, end, record)
        last_end = offset = end
    if last_end not in (None, offset):
        yield _build_segment(archive, last_end, offset, None)


def open_archive(folder: str, name: str) -> BinaryIO:
    """Open an archive for reading. `folder` must be fully qualified, including its scheme."""
    file_system, path = _resolve_filesystem(folder)
    return io.BufferedReader(
        file_system.open_input_file(f"{path}/{name}"), 16 * _BUFFER_BYTES
    )


@contextmanager
def replacing(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt; rename it to `name` on success."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as output:
        yield output
    file_system.move(temp_path, f"{path}/{name}")


class _GzipMember(io.RawIOBase):
    """Decompresses the next gzip member of `archive`, leaving the file position just after it."""

    def __init__(self, archive: BinaryIO) -> None:
        self._archive = archive
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(4096)
            if not compressed:
                raise ValueError("The archive ends within a record.")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)


def _read_record_at(archive: BinaryIO, offset: int) -> tuple[Record, int]:
    """Return the record at `offset` and its end offset. Raise if it is missing or invalid."""
    archive.seek(offset)
    is_gzipped = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(offset)
    stream = (
        io.BufferedReader(_GzipMember(archive), _BUFFER_BYTES)
        if is_gzipped
        else archive
    )
    if not stream.readline(16).startswith(_VERSION_PREFIX):
        raise ValueError("No record begins here.")
    headers = _read_headers(stream)
    length = int(headers.get("content-length", -1))
    if "warc-record-id" not in headers or not 0 <= length < _MAX_BLOCK_BYTES:
        raise ValueError("The record lacks an id or a length.")
    block = stream.read(length)
    if stream.read(len(_RECORD_END)) != _RECORD_END or (is_gzipped and stream.read(1)):
        raise ValueError("The record does not end where its length says.")
    _check_digest(block, headers.get("warc-block-digest", ""))
    return Record(headers, block), archive.tell()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("A header is cut off or malformed.")
        name = name.lower()
        headers[name] = value.strip()
    return headers


def _check_digest(block: bytes, expected_digest: str) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise ValueError("The block does not match its digest.")


def _find_next_record_start(archive: BinaryIO, offset: int) -> int:
    """Return the first candidate record start at or after `offset`, or the end-of-file offset."""
    while True:
        archive.seek(offset)
        data = archive.read(_BUFFER_BYTES + len(_VERSION_PREFIX))
        if match := _RECORD_START.search(data):
            return offset + match.start()
        if len(data) <= _BUFFER_BYTES:
            return offset + len(data)
        offset += _BUFFER_BYTES


def _build_segment(
    archive: BinaryIO, start: int, end: int, record: Record | None
) -> Segment:
    archive.seek(start)
    hasher = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        hasher.update(archive.read(min(_BUFFER_BYTES, end - offset)))
    return Segment(start, end - start, hasher.digest(), record)


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
