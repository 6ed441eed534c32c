"""DuckDB SQL for the expected streaming output once all input has been processed."""

from fadeout.queries.engagement_sql import INACTIVITY_GAPS
from fadeout.queries.features_sql import LABELLED_TABLE
from fadeout.queries.logs_sql import CLASSIFIED_LINES

LINE_COUNTS = f"""
    SELECT kind, log_date, outcome, count(*) AS n_lines FROM ({CLASSIFIED_LINES}) GROUP BY ALL
"""

CURRENT_LABELS = f"""
    SELECT uid, days_from_lastplay, days_from_lastdown, label FROM ({LABELLED_TABLE})
"""

CURRENT_ALERTS = f"""
    SELECT uid, last_active, last_active + 12 AS alert_date, returned_on FROM {INACTIVITY_GAPS}
    WHERE alert_date <= horizon AND coalesce(returned_on > alert_date, true)
"""
