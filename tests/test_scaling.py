"""Tests for the physical plans and settings that keep jobs efficient and safe on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_if, floor, lit, spark_partition_id

from skytally import runtime
from skytally.operators.lookup import look_up
from skytally.operators.ordered import partition_for_ordering, with_previous
from skytally.plans import cleaning, entities, hubs, ingest, tracks
from skytally.queries import flights, headline, traffic
from skytally.sources.tables import Tables
from tests.builders import DEFAULT_RUN_TS, create_input_df, make_time_details
from tests.comparing import get_physical_plan


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def test_cleaning_avoids_shuffle_and_prunes_trail_column(tables):
    lookups = tables["countries"], tables["registration_prefixes"]
    plan = get_physical_plan(cleaning.clean(tables["flights_detailed"], *lookups))
    assert "Exchange hashpartitioning" not in plan
    assert "trail" not in plan


def test_ranking_uses_predicate_pushdown_and_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(headline.most_active_airline(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(airline_iata)" in plan
    assert "partial_count" in plan
    assert "time_details" not in plan


def test_deduplicates_before_shuffle(tables):
    latest_df = entities.get_latest_flights(tables["flights_detailed"])
    for df in (latest_df, ingest.read_valid_records(tables, ingest.DETAIL_FEED)):
        pre_shuffle_plan = get_physical_plan(df).rpartition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_json_body_is_parsed_once_for_all_columns(tables):
    assert (
        get_physical_plan(ingest.read_valid_records(tables, ingest.FLIGHT_FEED)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "inputs"),
    [
        (flights.positions_with_latest_details, 2),
        (traffic.airline_punctuality, 1),
        (traffic.peak_ongoing_flights, 1),
        (traffic.continent_flow_totals, 2),
    ],
)
def test_reused_inputs_are_scanned_once(spark, awkward_dir, query, inputs):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan")
        == inputs
    )


def test_only_small_lookup_tables_are_broadcast(spark):
    df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        look_up(df, spark.range(10**3), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        look_up(df, spark.range(10**8), "id")
    )


def test_connections_are_counted_without_broadcasting_the_schedule(spark):
    legs = {"in": ("AAA", "HUB", (1, 1000)), "out": ("HUB", "BBB", (5000, 9000))}
    rows = [
        {
            "id": flight_id,
            "run_ts": DEFAULT_RUN_TS,
            "time_details": make_time_details(scheduled),
        }
        | dict(zip(entities.ROUTE, route))
        for flight_id, (*route, scheduled) in legs.items()
    ]
    counts_df = hubs.count_connections(create_input_df(spark, "flights_detailed", rows))
    assert counts_df.collect() == [("HUB", 1, 0, 1)]
    assert "Broadcast" not in get_physical_plan(counts_df)


def test_connections_are_counted_without_joins_or_per_scope_row_duplication(tables):
    plan = get_physical_plan(hubs.count_connections(tables["flights_detailed"]))
    assert (plan.count("Join"), plan.count("Generate"), plan.count("Exchange")) == (
        0,
        2,
        5,
    )


@pytest.mark.parametrize("by_range", [False, True])
def test_ordered_partitioning_splits_skewed_key_across_partitions(spark, by_range):
    df = spark.range(1_000_000).withColumn("key", lit("hot"))
    bucket_col = None if by_range else floor(col("id") / 1000)
    lagged_df = with_previous(
        *partition_for_ordering(df, ["key"], ["id"], bucket_col), ["id"]
    )
    has_correct_lag = col("previous.id") == col("id") - 1
    partition_counts_df = lagged_df.groupBy(spark_partition_id()).agg(
        count_if(has_correct_lag).alias("rows")
    )
    row_counts = [partition.rows for partition in partition_counts_df.collect()]
    assert sum(row_counts) == 999_999
    assert max(row_counts) < sum(row_counts) / 3


@pytest.mark.parametrize(
    "query",
    [
        flights.flight_track_summary,
        flights.flight_detail_change_log,
        flights.merge_flight_trails,
        flights.positions_with_latest_details,
        flights.knock_on_delay_chains,
    ],
)
def test_ordered_operations_share_one_shuffle_without_skew(spark, data_root, query):
    assert (
        get_physical_plan(query(spark, str(data_root / "sf0.1"))).count("Exchange") == 1
    )


def test_ordered_partition_size_stays_bounded_as_table_grows(spark):
    def get_max_partition_size(num_rows):
        df = spark.range(num_rows).withColumn("key", floor(col("id") / 100))
        partitioned_df, _ = partition_for_ordering(df, ["key"], ["id"])
        partition_counts_df = partitioned_df.groupBy(spark_partition_id()).count()
        return max(partition["count"] for partition in partition_counts_df.collect())

    assert get_max_partition_size(6_000_000) < 1_100_000
    assert get_max_partition_size(12_000_000) < 1_100_000


def test_resampling_uses_one_sort_and_no_aggregation(spark):
    positions_df = spark.range(300).select(
        (col("id") % 100).cast("string").alias("id"),
        (floor(col("id") / 100) * 600).alias("position_time"),
        lit(DEFAULT_RUN_TS).alias("run_ts"),
        *(lit(0.0).alias(name) for name in ("latitude", "longitude", "altitude")),
    )
    resampled_df = tracks.resample_tracks(positions_df)
    plan = get_physical_plan(resampled_df)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )
    expected_keys = [
        (str(flight_id), ts) for flight_id in range(100) for ts in range(0, 1201, 300)
    ]
    assert sorted(row[:2] for row in resampled_df.collect()) == sorted(expected_keys)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )


def test_session_defaults_persist_until_last_context_exits(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "skytally.test.setting": "on"}
    first_context, second_context = (
        runtime.session_defaults(spark, settings) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert [spark.conf.get(name) for name in settings] == ["4", "on"]
    assert spark.conf.get("skytally.test.setting", None) is None
