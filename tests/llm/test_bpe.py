"""Test the BPE transducer against tiktoken, and decoding against Python's built-in UTF-8 decoder."""

import hashlib
import random
import sys
import unicodedata
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.bpe import SPLIT_PATTERN, decode_tokens, encode_texts
from skytally.llm.transducer import MergeTransducer
from skytally.llm.utf8 import Utf8StreamDecoder
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.frames import frame

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0  　'.é日🙂1٣",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoding(tokenizer.ranks).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    encoded = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert encoded == list(map(expected_ids, texts))
    assert list(map(tokenizer.decode, encoded)) == texts


def test_recently_assigned_unicode_alphanumerics_match_tiktoken(
    tokenizer, expected_ids
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"{char}'s" for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    encoded = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_match_tiktoken_with_small_arc_cache(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"abc", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(SINGLE_BYTES + rng.sample(candidates, 60))
    }
    transducer = MergeTransducer(ranks, max_arcs=50)
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    for length in [*range(1, 8)] * 10 + [200]:
        piece = "".join(rng.choices("abc", k=length))
        assert transducer.run([piece.encode()]) == reference_encode(piece)


def test_lookahead_is_bounded_for_long_inputs(tokenizer, expected_ids):
    transducer = MergeTransducer(tokenizer.ranks)
    rng = random.Random(0)
    for piece in (
        "a" * 20_000,
        "." * 20_000,
        "".join(rng.choices("etaoinsh", k=20_000)),
    ):
        assert transducer.run([piece.encode()]) == expected_ids(piece)
    assert transducer.longest_delay() <= 4 * max(map(len, tokenizer.ranks))


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe6\xed\xf0\xf4")).map(
            bytes
        )
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(tokenizer):
    ids = [[tokenizer.ranks[bytes([byte])]] for byte in "a🙂é".encode()[:-1]]
    assert list(tokenizer.decode_stream(ids)) == ["a", "", "", "", "🙂", "", "�"]


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "token_ids", "decoded"
    )
    rows = decode_tokens(encode_texts(docs_df, tokenizer), tokenizer).collect()
    texts = [text or "" for _, text in make_edge_case_documents()]
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (expected_ids(t), t) for t in texts
    ]
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_unknown_ids_decode_to_replacement_characters(spark, tokenizer):
    rows = [([tokenizer.ranks[b"a"], -5, None, 10**9],), (None,)]
    tokens_df = frame(spark, rows, "token_ids array<int>")
    assert collect_rows(decode_tokens(tokens_df, tokenizer).select("decoded")) == [
        ("a" + "�" * 3,),
        ("",),
    ]


def test_bpe_round_trip_query_on_sample_data(spark, sample_dir, expected_ids):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
