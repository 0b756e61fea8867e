"""Tests for source mixing: targets, schedules, and consistency of blocks, documents and usage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.mixing import Schedule, capped_targets, mix_sources, permute
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import read_sample_rows, with_conflicting_columns, split_words
from tests.llm.frames import frame

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SOURCE_WEIGHTS = {"a": 1, "b": 5, None: 2}
OPTIONS = {
    "weights": SOURCE_WEIGHTS,
    "volume": 1.2,
    "block_words": 16,
    "shard_blocks": 8,
}


def make_numbered_text(prefix: object, word_count: int) -> str:
    """Return synthetic text of `prefix/position` words, so each can be traced to its origin."""
    return " ".join(f"{prefix}/{position}" for position in range(word_count))


ROWS = [
    *(
        (doc_id, "aab"[doc_id % 3], make_numbered_text(doc_id, 5 + doc_id))
        for doc_id in range(30)
    ),
    (40, None, make_numbered_text(40, 3000)),
    (41, "unweighted", make_numbered_text(41, 50)),
    (42, "a", None),
    (43, "b", " \n"),
    *[(44, "b", "same\n row")] * 3,
    (None, "b", make_numbered_text("nameless", 7)),
]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = with_conflicting_columns(
        frame(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "identity",
        "offset",
        "parts",
    )
    return mix_sources(docs_df, **OPTIONS)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert capped_targets([10, 100, 890], [5, 2, 1], 1.5, 2) == [20, 200, 1280]
    assert capped_targets([400, 400], [3, 1], 1, 2) == [600, 200]
    assert capped_targets([10, 0, 90], [1, 1, 0], 1, 2) == [20, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        capped_targets([1], [-1], 1, 2)


@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_permute_returns_a_permutation_for_any_key(size, key):
    shuffled = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(shuffled) == list(range(size))
    assert size < 50 or np.mean(shuffled == np.arange(size)) < 0.4


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.floats(0, 2)), min_size=1, max_size=5)
)
def test_independently_sampled_shards_sum_to_targets(sources):
    sizes, targets = np.array(
        [(size, int(size * epochs)) for size, epochs in sources]
    ).T
    schedule = Schedule(sizes, targets, block_words=7, shard_blocks=10, seed=1)
    slots = [
        row
        for shard in range(schedule.shard_count())
        for row in zip(*schedule.slots(shard))
    ]
    assert sorted(10 * shard + slot for shard, slot, *_ in slots) == list(
        range(len(slots))
    )
    assert len({row[2:5] for row in slots}) == len(slots)
    assert all(
        7 * block + length <= sizes[source] for _, _, source, _, block, length in slots
    )
    for source, target_words in enumerate(targets):
        assert sum(row[5] for row in slots if row[2] == source) == target_words


def test_per_shard_block_counts_vary_around_weighted_share():
    schedule = Schedule(
        np.array([30_000, 10_000]), np.array([30_000, 10_000]), 1, 400, seed=0
    )
    block_counts = [schedule.counts(shard)[1][0] for shard in range(100)]
    assert np.mean(block_counts) == 300 and 5 < np.std(block_counts) < 20


def test_sources_meet_targets_and_rows_respect_epoch_cap(mix):
    usage = mix.usage().collect()
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, source, text in ROWS
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == Counter(
        doc_sizes
    )
    assert all(row.taken <= 2 * row.size for row in usage)
    for source, size, target in {
        (row.source, row.source_size, row.target) for row in usage
    }:
        assert size == sum(
            word_count for _, name, word_count in doc_sizes if name == source
        )
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        assert target == {"b": 2 * size, "unweighted": 0}.get(source, target)


def test_blocks_documents_and_usage_have_matching_word_counts(mix):
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    block_word_counts = Counter(
        word for block in blocks for word in split_words(block.text)
    )
    texts = [row.text for row in mixed_df.collect()]
    assert block_word_counts == Counter(
        word for text in texts for word in split_words(text)
    )
    assert block_word_counts.total() == sum(row.taken for row in mix.usage().collect())
    assert texts.count("same\n row") == 6
    partial_block_counts = Counter(
        block.source for block in blocks if len(split_words(block.text)) != 16
    )
    assert max(partial_block_counts.values()) <= 2


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    reordered_mix = mix_sources(
        frame(session, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA), **OPTIONS
    )
    assert_rows_equal(reordered_mix.usage(), collect_rows(mix.usage()))


def test_handles_empty_input(spark):
    empty_mix = mix_sources(frame(spark, [], SOURCE_DOCUMENT_SCHEMA), {"a": 1})
    assert empty_mix.usage().collect() == empty_mix.blocks().collect() == []


def test_query_meets_source_targets_on_sample_data(spark, sample_dir):
    sizes = Counter()
    for source, text in read_sample_rows(sample_dir, "documents", "source", "text"):
        sizes[source] += len(split_words(text))
    weights, capped = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if weights[name] * words_per_weight > 2 * sizes[name]
        ]
        if not over_cap:
            break
        capped |= {name: 2 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }

    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        rows_by_source[row.source].append(row)
    assert rows_by_source.keys() == sizes.keys()
    for name, rows in rows_by_source.items():
        target = capped.get(name) or weights[name] * words_per_weight
        assert (rows[0].source_size, rows[0].target) == (
            sizes[name],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
