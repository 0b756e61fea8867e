"""Infer the detail feed's schema to profile and preserve data that the declared schema omits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit

from skytally.functions import raw_json
from skytally.operators.harmonize import discover_fields, harmonize, type_profile
from skytally.plans.ingest import get_successful_responses
from skytally.runtime import materialize, repartition_if_small
from skytally.sources.lake import Lake


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses into a `members` map, keeping JSON objects with a string id."""
    members = raw_json.project_tokens(
        raw_json.parse_members(col("body")), lambda tokens: [tokens.alias("members")]
    )
    return (
        repartition_if_small(get_successful_responses(responses), "response_id")
        .select("response_id", "run_ts", members)
        .filter(raw_json.type_of(col("members")["id"]) == "string")
    )


def detect_type_conflicts(responses: DataFrame) -> DataFrame:
    """Return each top-level key with its observed JSON types and whether they conflict."""
    return type_profile(parse_valid_responses(responses)).drop("overflows")


def write_harmonized(responses: DataFrame, lake: Lake) -> DataFrame:
    """Write a new Parquet table to the audit zone, with a row per response and a column per key.

    Returns the values coerced to strings because of type conflicts, read back from that table as
    `response_id`, `field` and `value`.
    """
    path = lake.new_folder("audit", "Harmonized_details")
    records = materialize(parse_valid_responses(responses))
    fields = discover_fields(records)
    harmonized = harmonize(records, fields)
    harmonized.write.parquet(path)
    stored = lake.spark.read.schema(harmonized.schema).parquet(path)
    map_args = [
        expr
        for field in fields
        if field.conflicting
        for expr in (lit(field.key), col("`" + field.column.replace("`", "``") + "`"))
    ]
    values_by_field = create_map(*map_args).cast("map<string,string>")
    return stored.select(
        "response_id", explode(values_by_field).alias("field", "value")
    )
