"""Impute song lengths for plays excluded because the client sent a null or non-positive length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeout.functions.events import completion_ratio, is_valid
from fadeout.operators.cohorts import user_status
from fadeout.operators.features import DEFAULT_RULES, ChurnRules, labelled_table
from fadeout.schema import PLAY
from fadeout.storage import checkpoint, write_table

LOCAL_FILE_SONG_ID = 0
NUM_SALT_BUCKETS = 64


def compute_modal_song_lengths(plays: DataFrame) -> DataFrame:
    """Return each song's most frequent length among its valid plays, taking the smallest on ties."""
    valid_plays = plays.filter(
        is_valid(PLAY) & (F.col("song_id") != LOCAL_FILE_SONG_ID)
    )
    length_counts = valid_plays.groupBy("song_id", "song_length").count()
    modal_length = F.min_by("song_length", F.struct(-F.col("count"), "song_length"))
    return length_counts.groupBy("song_id").agg(modal_length.alias("usual_length"))


def filter_repairable_plays(plays: DataFrame) -> DataFrame:
    """Return the plays that are invalid only because of a null or non-positive song length."""
    invalid_length_df = plays.filter("song_length IS NULL OR song_length <= 0")
    candidates_df = invalid_length_df.withColumns(
        {"as_sent": F.struct("*"), "song_length": F.lit(1)}
    )
    return candidates_df.filter(is_valid(PLAY)).select("as_sent.*")


def repair_plays(
    plays: DataFrame,
    downloads: DataFrame,
    output: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Impute the modal song length for repairable plays and rebuild the labelled table with them.

    Writes ``song_lengths``, ``unrepaired_plays`` and the rebuilt ``labelled_users`` under
    ``output``. For each user with a repairable play in the calendar, returns the repair counts and
    the label before and after; a label is null if the user is absent from the corresponding table.
    """
    modal_lengths = write_table(
        compute_modal_song_lengths(plays), f"{output}/song_lengths"
    )
    # Local files and popular songs skew the join key, so salt it and replicate lengths per salt.
    salt = F.pmod(F.xxhash64("uid", "log_date", "play_time"), F.lit(NUM_SALT_BUCKETS))
    salted_plays = checkpoint(filter_repairable_plays(plays).withColumn("salt", salt))
    salted_lengths = (
        salted_plays.select("song_id", "salt").distinct().join(modal_lengths, "song_id")
    )
    joined_df = checkpoint(
        salted_plays.join(salted_lengths, ["song_id", "salt"], "left")
    )
    unmatched_df = joined_df.filter("usual_length IS NULL").select(*plays.columns)
    write_table(unmatched_df, f"{output}/unrepaired_plays")

    imputed_df = joined_df.withColumn("song_length", F.col("usual_length")).select(
        *plays.columns
    )
    rebuilt_df = labelled_table(plays.union(imputed_df), downloads, rules)
    after_df = write_table(rebuilt_df, f"{output}/labelled_users")
    before_df = user_status(plays, downloads, rules)
    return (
        imputed_df.filter(rules.calendar.covers())
        .groupBy("uid")
        .agg(
            F.count("*").alias("broken"),
            F.count("song_length").alias("repaired"),
            F.avg(F.when(F.isnotnull("song_length"), completion_ratio())).alias(
                "repaired_perc"
            ),
        )
        .join(before_df.selectExpr("uid", "label AS label_before"), "uid", "left")
        .join(after_df.selectExpr("uid", "label AS label_after"), "uid", "left")
    )
