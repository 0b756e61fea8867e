"""Split labelled texts into training and calibration sets for a classifier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from skytally.llm.tasks import text_bytes
from skytally.operators.lookup import look_up
from skytally.runtime import materialize

_MAX_TRAIN_FRACTION = 0.75


@dataclass(frozen=True)
class TrainingSplit:
    """A size-bounded training `sample` of full texts per label, and the held-out rows in `rest`.

    `rest` has the columns `text`, `label` and `weight`. The weights compensate for the rows removed
    by sampling, preserving the original label distribution.
    """

    sample: dict[object, list[bytes]]
    rest: DataFrame


def split_for_training(
    labelled_df: DataFrame, label_col: str, sample_bytes: int
) -> TrainingSplit:
    """Sample distinct texts by hash, dividing the `sample_bytes` budget equally among labels.

    Each label gets at least one text and may exceed its budget by one text. Duplicate texts are
    assigned to the same split. Rows with a null label are dropped.
    """
    hash_fraction = (shiftrightunsigned(xxhash64(text_bytes()), 11) / 2.0**53).alias(
        "draw"
    )
    df = labelled_df.filter(col(label_col).isNotNull()).select(
        text_bytes().alias("text"), col(label_col).alias("label"), hash_fraction
    )
    total_bytes = F.sum(length("text") + 1).alias("bytes")
    label_stats = materialize(
        df.groupBy("label").agg(total_bytes, F.min("draw").alias("low"))
    )
    bytes_per_label = sample_bytes / max(label_stats.count(), 1)
    train_fraction = least(bytes_per_label / col("bytes"), lit(_MAX_TRAIN_FRACTION))
    cutoffs = label_stats.select(
        "label",
        greatest(train_fraction, "low").alias("cutoff"),
        (1 / (1 - train_fraction)).alias("weight"),
    )
    df = look_up(df, cutoffs, "label")

    preceding_rows = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sample_df = (
        df.filter("draw <= cutoff")
        .select("label", "draw", "text")
        .distinct()
        .withColumn("used", F.sum(length("text")).over(preceding_rows))
        .filter(coalesce("used", lit(0)) < bytes_per_label)
    )
    sample: dict[object, list[bytes]] = {}
    for row in sorted(sample_df.collect()):
        sample.setdefault(row.label, []).append(bytes(row.text))
    return TrainingSplit(
        sample, df.filter("draw > cutoff").select("text", "label", "weight")
    )
