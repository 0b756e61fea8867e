"""Parse the landed JSON feeds into typed snapshots in the ingest zone.

Every record is written to exactly one place: `ingest/<dataset>` if valid, or the quarantine zone
with its raw body and a rejection reason. Late-arriving records are stored under their original
run. Ingestion is idempotent: records that are already stored are skipped.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when
from pyspark.sql.types import StructType

from skytally.functions import raw_json
from skytally.operators.lookup import semi_join
from skytally.operators.ranking import count_by, deduplicate_by_key
from skytally.runtime import run_concurrently, materialize, repartition_if_small
from skytally.schemas import AIRPORT, DETAIL, LONG, POSITION, RUN, TEXT, record
from skytally.sources.lake import AIRLINES, AIRPORTS, DETAILS, FLIGHTS, Lake
from skytally.sources.snapshots import SnapshotTable
from skytally.sources.tables import Tables


@dataclass(frozen=True)
class Feed:
    """A landed feed's dataset name, record id column and JSON body schema."""

    dataset: str
    record_id: str
    body: StructType


FLIGHT_FEED = Feed(FLIGHTS, "line_id", POSITION)
DETAIL_FEED = Feed(DETAILS, "response_id", DETAIL)
AIRPORT_FEED = Feed(AIRPORTS, "entry_id", AIRPORT)
AIRLINE_FEED = Feed(AIRLINES, "entry_id", record(Code=TEXT, Name=TEXT, ICAO=TEXT))
DIRECTORY_FEEDS = (AIRPORT_FEED, AIRLINE_FEED)
FEEDS = (FLIGHT_FEED, DETAIL_FEED, *DIRECTORY_FEEDS)


def is_successful() -> Column:
    """Check whether a detail request succeeded."""
    return col("outcome") == "ok"


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return successful detail responses, deduplicated by `response_id`."""
    return deduplicate_by_key(responses.filter(is_successful()), ["response_id"])


def read_landed_records(landing: Tables, feed: Feed) -> DataFrame:
    """Read a feed's raw records from the landing tables."""
    if feed is DETAIL_FEED:
        return get_successful_responses(landing["landed_details"])
    if feed is FLIGHT_FEED:
        return landing["landed_flights"]
    return landing["landed_directories"].filter(col("feed") == feed.dataset)


def parse(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse JSON bodies into typed columns. `reason` and `body` are set only on rejected rows."""

    def decode_and_validate(tokens: Column) -> list[Column]:
        reason = when(tokens.isNull(), "not a JSON object")
        if "id" in feed.body.names:
            reason = reason.when(
                raw_json.as_string(tokens["id"]).isNull(), "no string id"
            )
        return [
            raw_json.decode_fields(tokens, feed.body).alias("values"),
            reason.alias("reason"),
        ]

    body, reason = col("body"), col("reason")
    parsed = raw_json.project_tokens(
        raw_json.parse_object(body, feed.body), decode_and_validate
    )
    return (
        repartition_if_small(records, feed.record_id)
        .select(feed.record_id, "run_ts", body, parsed)
        .withColumn("body", when(reason.isNotNull(), body))
        .select(feed.record_id, "run_ts", "values.*", reason, body)
        .withColumnsRenamed({name: name.lower() for name in feed.body.names})
    )


def read_valid_records(landing: Tables, feed: Feed) -> DataFrame:
    """Return a feed's valid parsed records, for jobs that use them without storing them."""
    parsed = parse(read_landed_records(landing, feed), feed)
    return parsed.filter(col("reason").isNull()).drop("reason", "body")


def quarantine_table(lake: Lake, feed: Feed) -> SnapshotTable:
    """Return the quarantine table for a feed's rejected records."""
    schema = record(**{feed.record_id: LONG}, reason=TEXT, body=TEXT)
    return lake.snapshots("quarantine", feed.dataset, schema)


def unknown_entries_table(lake: Lake) -> SnapshotTable:
    """Return the quarantine table for directory entries with an unrecognized feed."""
    schema = record(entry_id=LONG, feed=TEXT, body=TEXT)
    return lake.snapshots("quarantine", "Unknown_directories", schema)


def ingest(records: DataFrame, feed: Feed, lake: Lake) -> None:
    """Parse `records` not yet stored in one pass, appending valid rows and quarantining others."""
    table = lake.ingest(feed.dataset)
    parsed = parse(table.unseen(records, [feed.record_id]), feed)
    quarantine_records(table.append_where(parsed, col("reason").isNull()), feed, lake)


def quarantine_records(rejected: DataFrame, feed: Feed, lake: Lake) -> None:
    """Quarantine `rejected` records, rebalancing first as they are sparse across partitions."""
    quarantine_table(lake, feed).append_rows(
        rejected.hint("rebalance"), [feed.record_id]
    )


def extract(landing: Tables, lake: Lake, feeds: tuple[Feed, ...] = FEEDS) -> None:
    """Ingest all landed records for `feeds`."""

    def extract_feed(feed: Feed) -> None:
        ingest(read_landed_records(landing, feed), feed, lake)

    def quarantine_unknown_entries() -> None:
        is_known_feed = col("feed").isin(AIRPORTS, AIRLINES).eqNullSafe(True)
        unknown_entries = landing["landed_directories"].filter(~is_known_feed)
        unknown_entries_table(lake).append_rows(unknown_entries, ["entry_id"])

    steps = [partial(extract_feed, feed) for feed in feeds]
    if any(feed in DIRECTORY_FEEDS for feed in feeds):
        steps.append(quarantine_unknown_entries)
    run_concurrently(lake.spark, steps)


def store_typed(flights: DataFrame, dataset: str, lake: Lake) -> SnapshotTable:
    """Append already typed `flights` to the ingest zone, skipping existing records."""
    snapshots = lake.ingest(dataset)
    if (missing := snapshots.lacking(flights, ["id"])) is not None:
        snapshots.append(missing.to(record(snapshots.schema, RUN)))
    return snapshots


def reconcile(landing: Tables, lake: Lake) -> DataFrame:
    """Count `delivered`, `written` and `rejected` records per dataset and run after `extract`.

    Row counts are sufficient for runs that contain only this delivery. Record-level matching is
    used only for runs that also contain earlier deliveries.
    """

    def read_row_counts(table: SnapshotTable, name: str) -> DataFrame:
        return table.catalogue().select("run_ts", col("row_count").alias(name))

    def reconcile_feed(feed: Feed) -> DataFrame:
        join_keys = ["run_ts", feed.record_id]
        table = lake.ingest(feed.dataset)
        records = read_landed_records(landing, feed).select(*join_keys)
        count_dfs = [
            records.select("run_ts", lit(1).alias("delivered")),
            read_row_counts(table, "written"),
            read_row_counts(quarantine_table(lake, feed), "rejected"),
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        ).fillna(0)
        sums = (F.sum(name).alias(name) for name in combined.columns[1:])
        counts = materialize(
            combined.groupBy("run_ts").agg(*sums).filter("delivered > 0")
        )
        mismatched_runs = counts.filter("delivered != written + rejected").select(
            "run_ts"
        )
        if not mismatched_runs.isEmpty():
            matched = semi_join(records, mismatched_runs).join(
                table.read_runs(mismatched_runs), join_keys, "left_semi"
            )
            recount = mismatched_runs.join(
                count_by(matched, ["run_ts"], "found"), "run_ts", "left"
            ).fillna(0)
            counts = counts.join(recount, "run_ts", "left")
            counts = counts.withColumn("written", coalesce("found", "written"))
        dataset = lit(feed.dataset).alias("dataset")
        rejected = (col("delivered") - col("written")).alias("rejected")
        return counts.select(dataset, "run_ts", "delivered", "written", rejected)

    feed_counts = run_concurrently(
        lake.spark, [partial(reconcile_feed, feed) for feed in FEEDS]
    )
    return reduce(DataFrame.unionByName, feed_counts)


def summarize_rejections(lake: Lake) -> DataFrame:
    """Count quarantined `records` by dataset, day, rejection `reason` and body `shape`."""
    body = col("body")
    shape = (
        when(body.isNull(), "missing")
        .when(~body.rlike(r"\S"), "blank")
        .when(body.rlike(r"\A\s*<"), "markup")
        .when(body.rlike(r"\A\s*\{"), "object")
        .otherwise("other")
    )

    def count_rejections(table: SnapshotTable, reason: Column) -> DataFrame:
        dataset = lit(table.dataset)
        day = to_date("run_ts")
        group_keys = [
            dataset.alias("dataset"),
            day.alias("snapshot_date"),
            reason.alias("reason"),
        ]
        return count_by(table.read(), [*group_keys, shape.alias("shape")], "records")

    steps = [
        partial(count_rejections, quarantine_table(lake, feed), col("reason"))
        for feed in FEEDS
    ]
    steps.append(
        partial(count_rejections, unknown_entries_table(lake), lit("unknown feed"))
    )
    count_dfs = run_concurrently(lake.spark, steps)
    return reduce(DataFrame.unionByName, count_dfs)


def read_directory_entries(lake: Lake) -> DataFrame:
    """Union all ingested airport and airline snapshots, renaming the airport `iata` to `code`."""
    airports, airlines = (
        lake.ingest(feed.dataset).read().withColumn("feed", lit(feed.dataset))
        for feed in DIRECTORY_FEEDS
    )
    entries = airports.withColumnRenamed("iata", "code")
    entries = entries.unionByName(airlines, allowMissingColumns=True)
    location_columns = ["country", "latitude", "longitude", "altitude"]
    return entries.select(
        "entry_id", "run_ts", "feed", "code", "name", "icao", *location_columns
    )
