"""Sparse lookup join for wide rows, using a Bloom filter to avoid shuffling unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skytally.llm.tasks import temp_column_name
from skytally.operators.lookup import BROADCAST_LIMIT_BYTES
from skytally.runtime import estimate_size_bytes, materialize

# Offsets of the three bit indices within a key's hash. The low bits select the filter word.
_BIT_INDEX_OFFSETS = (40, 46, 52)


def look_up_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    filter_words: int = 1 << 20,
) -> DataFrame:
    """Left join `rows` to `lookup`, which must be unique on the join key `on`.

    The key must have the same type on both sides. A lookup within `limit_bytes` is broadcast.
    Otherwise, a Bloom filter of at most `filter_words` longs is broadcast instead, and only rows
    that pass it are shuffled. The default size filters out most unmatched rows for up to 30 million
    keys. Beyond that, the false positive rate keeps rising, but the result is unaffected.
    """
    key_col = temp_column_name()
    word_col = temp_column_name()
    bits_col = temp_column_name()
    condition = col(on) == col(key_col)
    right = lookup.withColumnRenamed(on, key_col)
    if estimate_size_bytes(lookup) <= limit_bytes:
        return rows.join(broadcast(right), condition, "left").drop(key_col)

    index = pmod(xxhash64(on), lit(filter_words))
    mask = _bit_mask(xxhash64(on))
    bloom = materialize(
        lookup.groupBy(index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    probed = rows.join(broadcast(bloom), index == col(word_col), "left")
    hit = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    nulls = [lit(None).cast(field.dataType) for field in lookup.drop(on).schema]
    unmatched = probed.filter(~hit).drop(word_col, bits_col).select("*", *nulls)
    joined = (
        probed.filter(hit)
        .drop(word_col, bits_col)
        .join(right, condition, "left")
        .drop(key_col)
    )
    return joined.union(unmatched)


def _bit_mask(key_hash: Column) -> Column:
    mask, one = lit(0), lit(1).cast("long")
    for offset in _BIT_INDEX_OFFSETS:
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
