"""Data quality checks for the feed and the lookup tables that the results depend on."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import country_audits, detail_types, monitoring, tracks
from skytally.sources.tables import Tables


def correct_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country spelling in the flight details with its correction and frequency."""
    return country_audits.count_country_spellings(
        Tables(spark, data_dir)["flights_detailed"]
    )


def countries_missing_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin and destination countries that have no continent after cleaning."""
    tables = Tables(spark, data_dir)
    return country_audits.find_names_without_continent(
        tables["flights_detailed"], tables["countries"]
    )


def nonstandard_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that do not match the lookup table even after correction."""
    tables = Tables(spark, data_dir)
    unresolved_df = country_audits.find_unresolved_names(
        tables["flights_detailed"], tables["countries"]
    )
    return unresolved_df.select("country_name")


def suggest_country_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest standard name for each unresolved country, to extend the corrections."""
    tables = Tables(spark, data_dir)
    return country_audits.suggest_corrections(
        tables["flights_detailed"], tables["countries"]
    )


def registrations_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leading characters of unmatched tail numbers, to extend the prefix lookup."""
    tables = Tables(spark, data_dir)
    return country_audits.find_unmatched_registration_marks(
        tables["flights"], tables["registration_prefixes"]
    )


def airport_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports whose country differs between the flight details and the directory."""
    tables = Tables(spark, data_dir)
    return country_audits.find_airport_country_mismatches(
        tables["flights_detailed"], tables["airports"]
    )


def detail_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw detail feed's keys and flag those whose JSON type varies between records."""
    return detail_types.detect_type_conflicts(Tables(spark, data_dir)["landed_details"])


def detail_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detail request outcomes and retry wait time per run."""
    return monitoring.summarize_fetch_outcomes(
        Tables(spark, data_dir)["landed_details"]
    )


def detail_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, 'N/A' and blank values per day for each string column of the details."""
    return monitoring.profile_completeness(Tables(spark, data_dir)["flights_detailed"])


def directory_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes in use that are missing or duplicated in the directories."""
    tables = Tables(spark, data_dir)
    directories = tables["airlines"], tables["airports"]
    return monitoring.find_directory_mismatches(tables["flights"], *directories)


def feed_health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed pulls, duplicate rows, stale positions and detail coverage per run."""
    tables = Tables(spark, data_dir)
    return monitoring.compute_run_health(tables["flights"], tables["flights_detailed"])


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, dropped and returning flights per run."""
    return monitoring.count_run_changes(Tables(spark, data_dir)["flights"])


def position_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps between consecutive position reports."""
    return tracks.detect_position_jumps(Tables(spark, data_dir)["flights"])
