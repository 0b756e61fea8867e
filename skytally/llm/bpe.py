"""Byte-level BPE tokenizer with transducer-based encoding and streaming decoding."""

import base64
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from skytally.llm.arrays import lengths_to_offsets
from skytally.llm.tasks import add_columns
from skytally.llm.transducer import MergeTransducer
from skytally.llm.utf8 import Utf8StreamDecoder

# The standard pre-tokenization pattern for byte-level BPE. Tokens never span two matches.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20

# Letters and numbers added in Unicode 16.0, which are missing from Python 3.13's `unicodedata`.
_ADDED_IN_UNICODE_16 = regex.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d40-\U00010d65"
    "\U00010d6f-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e"
    "\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3\U000116d0-\U000116e3"
    "\U00011bc0-\U00011be0\U00011bf0-\U00011bf9\U00013460-\U000143fa\U00016100-\U0001611d"
    "\U00016130-\U00016139\U00016d40-\U00016d6c\U00016d70-\U00016d79\U00018cff"
    "\U0001ccf0-\U0001ccf9\U0001e5d0-\U0001e5ed\U0001e5f0-\U0001e5fa]"
)
# Lookup table of the UTF-8 lead bytes of all Unicode whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_ENCODE_SLICE_BYTES = 4 << 20
_DECODE_STEP_TOKENS = 4096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Tokenizer:
    """A byte-level BPE tokenizer. Each token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks

    def __reduce__(self) -> tuple:
        """Pickle only the ranks; each worker builds the transducer lazily."""
        return Tokenizer, (self.ranks,)

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary that every executor holds."
            )
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text, encoding each distinct segment only once."""
        segments, text_offsets = _split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        # Sort for CPU cache locality: adjacent segments follow mostly the same transitions.
        order = pc.sort_indices(dict_encoded.dictionary)
        distinct_segments = dict_encoded.dictionary.take(order).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for segment in distinct_segments:
            ids += self._transducer.run(_pretokenize(segment))
            offsets.append(len(ids))
        encodings = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        segment_tokens = encodings.take(
            pc.sort_indices(order).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            segment_tokens.offsets.take(text_offsets), segment_tokens.values
        )

    def token_bytes(self, ids: Iterable[int]) -> bytes:
        """Return the concatenated bytes of `ids`, with U+FFFD for each out-of-vocabulary id."""
        indices = np.clip(np.asarray(ids, np.int64), -1, len(self._tokens) - 1)
        return b"".join(self._tokens[indices].tolist())

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterable[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(self.token_bytes(ids))
        yield decoder.close()

    def decode(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), _DECODE_STEP_TOKENS)
        return "".join(
            self.decode_stream(ids[i : i + _DECODE_STEP_TOKENS] for i in starts)
        )

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks)

    @cached_property
    def _tokens(self) -> np.ndarray:
        tokens = np.array([_REPLACEMENT_BYTES] * (max(self.ranks.values()) + 2), object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` for each full `text`, plus the `decoded` text if `round_trip` is set.

    Null and empty texts produce no ids. Special tokens are treated as ordinary text. Rows are
    encoded independently, so duplicate rows get the same ids, and empty input gives empty output.
    Letters and numbers are classified according to Unicode 16.0, as in tiktoken.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts.to_pylist())
        return [ids, _decode_batch(tokenizer_bc.value, ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return add_columns(docs, encode, schema, slice_bytes=_ENCODE_SLICE_BYTES)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    A null list is treated as empty. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = coalesce(col("token_ids").cast("array<long>"), array())

    def decode(id_lists: pa.ListArray) -> list[list[str]]:
        return [_decode_batch(tokenizer_bc.value, id_lists)]

    return add_columns(df, decode, "decoded string", ids)


def _decode_batch(tokenizer: Tokenizer, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(id_lists.value_lengths().to_numpy())
    return [tokenizer.decode(row) for row in np.split(ids, end_offsets[:-1])]


def _pretokenize(segment: bytes) -> list[bytes]:
    """Split a segment into `SPLIT_PATTERN` matches, treating invalid UTF-8 bytes as punctuation."""
    if segment.removeprefix(b" ").isalpha():
        return [segment]
    text = segment.decode("utf-8", "surrogateescape")
    if text.isascii() or text.replace("\n", "").isprintable():
        matches = SPLIT_PATTERN.findall(text)
    else:
        masked = "".join(map(_restrict_to_unicode_16, text))
        matches = [
            text[match.start() : match.end()]
            for match in SPLIT_PATTERN.finditer(masked)
        ]
    return [match.encode("utf-8", "surrogateescape") for match in matches]


def _restrict_to_unicode_16(character: str) -> str:
    """Mask post-Unicode 16.0 letters and numbers as U+FFFD so `regex` upgrades keep ids stable."""
    is_known = unicodedata.category(character) != "Cn" or _ADDED_IN_UNICODE_16.match(
        character
    )
    return character if is_known else "\N{REPLACEMENT CHARACTER}"


def _split_segments(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` before each word's leading space, which always starts a `SPLIT_PATTERN` match.

    Returns the segments and each text's offsets into the segment array.
    """
    data = b"".join(texts)
    raw = np.frombuffer(data, np.uint8)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[:-2] = (raw[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[raw[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, text_starts)
