"""Schemas for the play and download logs and the labelled user table."""

from dataclasses import dataclass

TITLE_FIELD = "song_name"
TEXT_FIELDS = ("device", TITLE_FIELD, "singer")


@dataclass(frozen=True)
class LogKind:
    """URL marker and record layout for one kind of log.

    A line contains the ``head`` fields, the title and the ``tail`` fields, separated by tabs.
    Titles may contain tabs themselves, so the tail fields are indexed from the end of the line.
    ``in_range`` is the SQL predicate that a parsed event must satisfy to be valid.
    """

    name: str
    url_marker: str
    head: tuple[str, ...]
    tail: tuple[str, ...]
    measures: tuple[str, ...]
    in_range: str = "true"

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.head, TITLE_FIELD, *self.tail)

    @property
    def integers(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field not in TEXT_FIELDS)

    @property
    def event_schema(self) -> str:
        column_defs = (
            f"{f} {'string' if f in TEXT_FIELDS else 'bigint'}" for f in self.fields
        )
        return ", ".join(["log_date date", *column_defs])

    @property
    def window_features(self) -> tuple[str, ...]:
        return tuple(
            f"{self.name}_{m}_{w}" for w in WINDOW_SUFFIXES for m in self.measures
        )

    @property
    def recency(self) -> str:
        return f"days_from_last{self.name}"

    @property
    def flag(self) -> str:
        """Name of the column that flags users with no events of this kind in the label window."""
        return f"{self.name}_label"


WINDOW_SUFFIXES = ("1st", "2nd", "3rd")

# The play and download line formats that the app's clients write.
PLAY = LogKind(
    name="play",
    url_marker="_play",
    head=("uid", "device", "song_id", "song_type"),
    tail=("singer", "play_time", "song_length", "paid_flag"),
    measures=("freq", "perc", "songs", "singers", "sum"),
    in_range="song_length > 0 AND play_time >= 0",
)
DOWN = LogKind(
    name="down",
    url_marker="_down",
    head=("uid", "device", "song_id"),
    tail=("singer", "some_flag"),
    measures=("freq", "singers"),
)
LOG_KINDS = (PLAY, DOWN)
EVENT_FIELDS = tuple(dict.fromkeys(PLAY.fields + DOWN.fields))

# The 23 features, in table column order (FEATURES) and model input order (MODEL_FEATURES).
FEATURES = (*PLAY.window_features, PLAY.recency, *DOWN.window_features, DOWN.recency)
MODEL_FEATURES = (
    *PLAY.window_features,
    *DOWN.window_features,
    PLAY.recency,
    DOWN.recency,
)
INTEGER_FEATURES = tuple(
    f for f in FEATURES if not f.startswith(("play_perc", "play_sum"))
)

LABELLED_COLUMNS = ("uid", *FEATURES, "label")
LABELLED_SCHEMA = ", ".join(
    [
        "uid bigint",
        *(f"{f} {'bigint' if f in INTEGER_FEATURES else 'double'}" for f in FEATURES),
        "label boolean",
    ]
)
