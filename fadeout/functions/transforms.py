"""Capping and log transforms for long-tailed model features. The helpers return SQL expressions."""

from fadeout.functions.text import double

# The cap on seconds listened per window, near the 97.5th percentile, and the columns it applies to.
LISTENING_CAP = 475000.0
CAPPED_FEATURES = ("play_sum_1st", "play_sum_2nd", "play_sum_3rd")

# Count features to log-transform, and the sentinel value used for log(0).
LOG_TRANSFORMED_FEATURES = (
    "play_freq_1st",
    "play_freq_2nd",
    "play_freq_3rd",
    "play_songs_3rd",
    "play_singers_3rd",
    "down_singers_1st",
    "down_singers_2nd",
    "down_singers_3rd",
)
LOG_OF_ZERO = -1.0


def cap_or_log_sql(feature: str, cap: float = LISTENING_CAP) -> str:
    """Return SQL that caps or log-transforms a feature listed above; others are unchanged."""
    if feature in CAPPED_FEATURES:
        return f"if({feature} > {double(cap)}, {double(cap)}, {feature})"
    if feature in LOG_TRANSFORMED_FEATURES:
        return f"if({feature} = 0, {double(LOG_OF_ZERO)}, ln({feature}))"
    return feature
