"""Replay stored tables through a streaming job to backfill its output tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import epoch_seconds
from skytally.sources import files
from skytally.sources.inbox import Inbox
from skytally.sources.lake import Lake


def replay(
    job: Callable[..., StreamingQuery],
    sources: Sequence[Inbox],
    lake: Lake,
    num_batches: int = 3,
    **lookups: DataFrame,
) -> None:
    """Run `job` over all of `sources` in about `num_batches` micro-batches and await termination.

    A folder is streamed in place, with one or more files per batch. A single-file table is split
    once into deliveries of consecutive runs. In both cases a restart processes only new data.
    """
    batched_sources = [
        _prepare_batched_source(source, num_batches, lake.deliveries(job.__name__))
        for source in sources
    ]
    job(
        *(source.stream() for source in batched_sources), lake=lake, **lookups
    ).awaitTermination()


def _prepare_batched_source(
    source: Inbox, num_batches: int, deliveries_path: str
) -> Inbox:
    stream_path = source.path
    if version := files.get_file_version(source.spark, source.path):
        versions_path = f"{deliveries_path}/{source.path.rpartition('/')[2]}"
        if not files.exists(source.spark, f"{versions_path}/{version}/_SUCCESS"):
            _split_into_deliveries(
                source.read(), num_batches, f"{versions_path}/{version}"
            )
        source = replace(source, path=f"{versions_path}/{version}")
        stream_path = f"{versions_path}/*/delivery=*"
    files_per_batch = max(len(source.read().inputFiles()) // num_batches, 1)
    return replace(
        source,
        path=stream_path,
        files_per_batch=min(source.files_per_batch, files_per_batch),
    )


def _split_into_deliveries(
    df: DataFrame, num_deliveries: int, output_path: str
) -> None:
    """Write the rows of `df` unchanged into `num_deliveries` partitions by `run_ts` quantile.

    At worst, a failed attempt leaves duplicate rows.
    """
    run_seconds = epoch_seconds("run_ts")
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.agg(percentile_approx(run_seconds, quantiles, 100)).first()[0] or []
    delivery_index = sum(
        ((run_seconds > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    writer = (
        df.withColumn("delivery", delivery_index)
        .write.partitionBy("delivery")
        .mode("append")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        output_path
    )
