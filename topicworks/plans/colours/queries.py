"""Colour queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from topicworks.envelope import source_position_columns
from topicworks.plans.colours import counts, jobs, moves
from topicworks.plans.colours.lines import BLOCKLIST, parse_lines, records_to_choices
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.topics import table_path, load_topic


def colour_blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and colour of each line whose raw colour value is not blocklisted."""
    return parse_lines(load_topic(spark, data_dir, "colour_topic"), BLOCKLIST)


def current_user_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest colour, reading a topic re-keyed by user as upserts."""
    records = jobs.rekey_colour_lines(spark, **_job_locations(spark, data_dir))
    return counts.latest_user_colours(records_to_choices(records))


def colour_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch backfill and return the user count per current favourite colour."""
    records = jobs.backfill_colour_counts(spark, **_job_locations(spark, data_dir))
    return jobs.decode_counts(records).select("colour", "users")


def colour_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every retraction and addition with its source position and the updated count."""
    records = jobs.build_colour_changelog(spark, **_job_locations(spark, data_dir))
    return jobs.decode_counts(records).select(
        *source_position_columns(), "delta", "user_id", "colour", "users"
    )


def colour_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day user counts per favourite colour."""
    return counts.daily_counts(_read_choices(spark, data_dir))


def colour_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean duration of each colour transition."""
    return moves.summarise_transitions(_read_choices(spark, data_dir))


def colour_share_projection(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Project each colour's share of users from historical transition probabilities."""
    return moves.project_colour_shares(_read_choices(spark, data_dir), steps)


def _read_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(load_topic(spark, data_dir, "colour_topic"))


def _job_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "lines": table_path(data_dir, "colour_topic"),
        "output": scratch_folder(spark, "colours"),
    }
