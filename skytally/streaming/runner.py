"""Shared helpers for starting streaming queries and incrementally recomputing time windows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, explode
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import epoch_seconds, floor_to, from_epoch_seconds
from skytally.operators.lookup import semi_join
from skytally.runtime import cached, session_defaults
from skytally.sources.lake import Lake

# Keep state on executor disks rather than on the heap, and upload only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Windows:
    """Windows over `run_ts` that slide by `step` seconds and last `steps * step` seconds."""

    step: int
    steps: int = 1

    def step_of_run(self) -> Column:
        """Return the `step` column: `run_ts` in epoch seconds, floored to the start of its step."""
        return floor_to(epoch_seconds("run_ts"), self.step).alias("step")

    def offsets(self) -> range:
        """Return each step's offset from the window start, in seconds."""
        return range(0, self.steps * self.step, self.step)


def start(
    updates: DataFrame,
    apply: Callable[[DataFrame], object],
    lake: Lake,
    job: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `apply` on the new or updated rows of each micro-batch.

    The query triggers every `interval` if given; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: apply(batch_df)
    )
    with session_defaults(updates.sparkSession, _STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", lake.checkpoint(job))
            .trigger(**trigger)
            .start()
        )


def start_windowed_query(
    facts: DataFrame,
    windows: Windows,
    group_cols: Sequence[str],
    refresh: Callable[[DataFrame], object],
    lake: Lake,
    job: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that persists `facts` and refreshes the groups and windows with new facts.

    `facts` must have an `id` and a `step` from `windows.step_of_run`. `refresh` receives all
    distinct facts seen so far for each affected group and window, with their `window_start`. Other
    windows are not read. Only new facts are stored, so reads need no shuffle to deduplicate.
    """
    key = ["step", *group_cols, *facts.drop("step", *group_cols).columns]
    state_table = replace(lake.state(job, facts.schema, key), insert_only=True)
    step, offsets = col("step"), windows.offsets()

    def assign_windows(df: DataFrame) -> DataFrame:
        window_starts = (from_epoch_seconds(step - offset) for offset in offsets)
        return df.withColumn("window_start", explode(array(*window_starts)))

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as batch_facts:
            batch_steps = batch_facts.agg(collect_set(step)).first()[0]
            required_steps = {
                batch_step - lookback + lookahead
                for batch_step, lookback, lookahead in product(
                    batch_steps, offsets, offsets
                )
            }
            stored_facts = state_table.read().filter(step.isin(required_steps))
            unseen_facts = batch_facts.subtract(
                semi_join(stored_facts, batch_facts.select("step", "id"))
            )
            # Commit the facts only after the refresh, so retrying a failed batch refreshes again.
            with state_table.upserting(unseen_facts) as new_facts:
                affected_groups = (
                    assign_windows(new_facts)
                    .select("window_start", *group_cols)
                    .distinct()
                )
                refresh(
                    semi_join(
                        assign_windows(stored_facts.union(new_facts)), affected_groups
                    )
                )

    return start(facts, process_batch, lake, job, interval)
