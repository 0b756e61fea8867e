"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skytally.functions.times import from_epoch_seconds
from skytally.plans import cleaning, estimates
from skytally.queries import traffic
from skytally.sources.tables import Tables
from tests.comparing import collect_rows, fetch_sql_rows

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT
        airline_iata,
        period,
        count(DISTINCT registration) FILTER (registration NOT IN ('', 'N/A')) AS aircraft,
        count(DISTINCT id) AS flights
    FROM (SELECT *, unnest([run_ts::DATE::VARCHAR, 'all']) AS period FROM flights)
    WHERE airline_iata NOT IN ('', 'N/A')
    GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(EXACT_DISTINCT_COUNTS_SQL, data_dir))
    estimated_rows = sorted(
        collect_rows(traffic.approx_distinct_aircraft(spark, data_dir))
    )
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    row_id = col("id")
    positions_df = spark.range(600_000).select(
        lit("Q0").alias("airline_iata"),
        F.hex(row_id % 99_999).alias("registration"),
        from_epoch_seconds(row_id % 2 * 86_400).alias("run_ts"),
        F.hex(row_id).alias("id"),
    )
    totals = (
        estimates.estimate_distinct_aircraft(positions_df)
        .filter(col("period") == "all")
        .first()
    )
    assert (totals.aircraft, totals.flights) == pytest.approx(
        (99_999, 600_000), rel=0.05
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    tables = Tables(spark, data_dir)
    lookup_dfs = tables["countries"], tables["registration_prefixes"]
    flights_df = cleaning.clean(tables["flights_detailed"], *lookup_dfs)
    valid_df = flights_df.filter(
        "origin_continent IS NOT NULL AND estimated_flight_duration > 0"
    )
    rows = collect_rows(
        valid_df.select("origin_continent", "estimated_flight_duration")
    )

    summaries = traffic.approx_duration_quantiles(spark, data_dir).collect()
    assert sum(summary.row_count for summary in summaries) == len(rows)
    for summary in summaries:
        durations = sorted(
            seconds
            for continent, seconds in rows
            if continent == summary.origin_continent
        )
        for column, quantile in estimates.QUANTILES.items():
            assert summary[column] in durations
            assert (
                bisect_left(durations, summary[column]) / len(durations)
                <= quantile + 0.005
            )
            assert (
                bisect_right(durations, summary[column]) / len(durations)
                >= quantile - 0.005
            )
