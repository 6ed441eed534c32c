"""Streaming alerts for inactive users.

Alerts use event time, not processing time: the *horizon* is the latest active date across all
users, and an alert is due once the horizon reaches its date. Late events can retract or correct an
alert, so each user's active days are retained in the streaming state.

Each user's alerts are stored in one row, including the one not yet due, and the horizon is stored
separately. A micro-batch therefore replaces alerts only for its own users, without reading any
others. Alerts for users with no new events become due as the horizon advances.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fadeout.operators.activity import active_days, long_inactivity_gaps, valid_activity
from fadeout.periods import CHURN_DAYS
from fadeout.sources.keyed_table import KeyedTable
from fadeout.streaming.runner import start_upserts

_ALERT_SCHEMA = "uid bigint, alerts array<struct<last_active: date, alert_date: date, returned_on: date>>"


@dataclass(frozen=True)
class AlertTable:
    by_user: KeyedTable
    latest_days: KeyedTable

    def read(self) -> DataFrame:
        """Return the alerts that are due: ``uid, last_active, alert_date, returned_on``."""
        (horizon,) = self.latest_days.read().agg(F.max("day")).first()
        alerts_df = self.by_user.read().select("uid", F.inline("alerts"))
        return alerts_df.filter(F.col("alert_date") <= F.lit(horizon))

    def update(self, users_df: DataFrame, inactivity_days: int, load_name: str) -> None:
        """Recompute and upsert each user's alerts from their full history of active ``days``."""
        # Write the horizon last: a failure between writes delays alerts but never raises a false one.
        self.by_user.upsert(
            users_df.withColumn("alerts", long_inactivity_gaps(inactivity_days)),
            load_name,
        )
        self.latest_days.upsert(
            users_df.agg(F.max(F.array_max("days")).alias("day")).dropna(), load_name
        )


def open_alert_table(spark: SparkSession, output: str) -> AlertTable:
    return AlertTable(
        KeyedTable(spark, f"{output}/user_alerts", _ALERT_SCHEMA, ["uid"]),
        KeyedTable(spark, f"{output}/horizon", "day date", ["day"], compact_after=1),
    )


def start_alerts(
    plays: DataFrame,
    downloads: DataFrame,
    output: str,
    inactivity_days: int = CHURN_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the table returned by :func:`open_alert_table`."""

    def upsert_batch(changed_users_df: DataFrame, load_name: str) -> None:
        open_alert_table(changed_users_df.sparkSession, output).update(
            changed_users_df, inactivity_days, load_name
        )

    return start_upserts(
        active_days(valid_activity(plays, downloads)), upsert_batch, output, every
    )
