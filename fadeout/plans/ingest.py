"""Ingest archives into typed play and download tables, quarantining every rejected line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.operators.archives import classify_blocks, fetch_blocks, repartition_blocks
from fadeout.operators.parsing import KEPT, OUTCOMES
from fadeout.periods import DEFAULT_CALENDAR, Calendar
from fadeout.plans.reports import logging_reasons
from fadeout.schema import EVENT_FIELDS, TEXT_FIELDS, LogKind
from fadeout.sources.stores import ArchiveStore
from fadeout.sources.tarballs import OK
from fadeout.storage import create_overwrite_writer

QUARANTINE, SKIPPED = "quarantine", "skipped"

_SCHEMA = ", ".join(
    [
        "kind string",
        *(
            f"{name} {'string' if name in TEXT_FIELDS else 'bigint'}"
            for name in EVENT_FIELDS
        ),
        "reason string, url string, line_index bigint, line binary, dataset string, log_date date",
    ]
)


@dataclass(frozen=True)
class IngestedLogs:
    """Reader for the ingestion output in ``output/logs``.

    Plays, downloads, quarantined lines and skipped archives are stored as the ``dataset``
    partitions of one Parquet table, so all four are written in a single pass over the archives
    and committed together.
    """

    spark: SparkSession
    output: str

    @property
    def folder(self) -> str:
        return f"{self.output}/logs"

    def events(self, kind: LogKind) -> DataFrame:
        return self._datasets(kind.name).select("log_date", *kind.fields)

    def all_events(self) -> DataFrame:
        """Return plays and downloads in a common schema; ``flag`` is each kind's last field."""
        return self._datasets("play", "down").selectExpr(
            *(
                "kind",
                "log_date",
                "uid",
                "device",
                "song_id",
                "song_type",
                "song_name",
                "singer",
            ),
            *("play_time", "song_length", "coalesce(paid_flag, some_flag) AS flag"),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as raw bytes, with their source and reject reason."""
        columns = ("kind", "log_date", "url", "line_index", "reason", "line")
        return self._datasets(QUARANTINE).select(*columns)

    def skipped_archives(self) -> DataFrame:
        return self._datasets(SKIPPED).select("kind", "log_date", "url", "reason")

    def line_counts(self) -> DataFrame:
        """Count lines per log kind and day, in total and by outcome."""
        outcome = F.coalesce("reason", F.lit(KEPT))
        return (
            self._datasets("play", "down", QUARANTINE)
            .groupBy("kind", "log_date")
            .agg(
                F.count("*").alias("n_lines"),
                *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
            )
        )

    def _datasets(self, *names: str) -> DataFrame:
        logs_df = self.spark.read.schema(_SCHEMA).parquet(self.folder)
        return logs_df.filter(F.col("dataset").isin(*names))


def to_ingest_schema(classified_df: DataFrame) -> DataFrame:
    """Project classified lines to the :class:`IngestedLogs` schema, with one row per copy."""
    is_valid = f"outcome = '{KEPT}'"
    return classified_df.selectExpr("*", "explode(sequence(1, copies))").selectExpr(
        "kind",
        *(f"if({is_valid}, {name}, NULL) AS {name}" for name in EVENT_FIELDS),
        f"if({is_valid}, NULL, outcome) AS reason",
        f"if({is_valid}, NULL, url) AS url",
        f"if({is_valid}, NULL, line_index) AS line_index",
        f"if({is_valid}, NULL, binary(line)) AS line",
        f"if({is_valid}, kind, if(status = '{OK}', '{QUARANTINE}', '{SKIPPED}')) AS dataset",
        "log_date",
    )


def ingest_logs(
    manifest: DataFrame,
    store: ArchiveStore,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    spread: bool = False,
) -> IngestedLogs:
    """Load the selected archives into tables partitioned by day. A rerun fully overwrites them.

    Text is shuffled only when ``spread`` is set, to parse a few very large archives on all cores.
    """
    logs = IngestedLogs(manifest.sparkSession, output)
    blocks = fetch_blocks(manifest, store, calendar)
    logs_df = to_ingest_schema(
        classify_blocks(repartition_blocks(blocks) if spread else blocks)
    )
    with logging_reasons(logs_df, logs.folder) as observed_df:
        writer = create_overwrite_writer(observed_df, logs.folder).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(logs.folder, partitionBy=["dataset", "log_date"])
    return logs
