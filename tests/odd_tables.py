"""Generate small edge-case tables. All data, including the corrupt records, is synthetic."""

import gzip
import io
import random
import tarfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fadeout.schema import (
    DOWN,
    FEATURES,
    LABELLED_COLUMNS,
    PLAY,
    INTEGER_FEATURES,
    LogKind,
)

BOM, WIDE_SPACE, HARD_SPACE, LINE_SEPARATOR = map(chr, (0xFEFF, 0x3000, 0xA0, 0x2028))
GUEST, LARGEST = 7, 2**63 - 1

SINGERS = ["A", "a", "A ", "", None, "Zo" + chr(0xE9), "Zoe" + chr(0x301), "x" * 2000]
DEVICES = ["ar", "AR", "ip", "", None, chr(0xFF41), chr(0x1F4F1)]
EDGE_CASE_NUMBERS = [
    "+7",
    "007",
    "-0",
    "1.0",
    "2e3",
    "1_000",
    "",
    "0x1f",
    "+",
    chr(0xFF17),
    "\x015",
]
EDGE_CASE_NUMBERS += [
    str(LARGEST),
    str(LARGEST + 1),
    str(-LARGEST - 1),
    "0" * 30 + "5",
    f"{BOM}5",
]
TITLES = [
    "Song",
    "Part\tTwo",
    "\t a\t\tb ",
    '"open quote',
    "a\rb",
    f"a{LINE_SEPARATOR}b",
    "",
]
PADDING = ["", "", "", "", " ", "\r", WIDE_SPACE, HARD_SPACE, "\x85"]


def make_tar(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar archive from (name, content) pairs. None content creates a directory entry."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            header = tarfile.TarInfo(name)
            header.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            header.size = len(content or b"")
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def archive_of(text: bytes) -> bytes:
    return gzip.compress(make_tar(("day.log", text)))


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(5)
    cohort = [
        _generate_user(rng, uid) for uid in [-LARGEST - 1, LARGEST, *range(-20, 380)]
    ]
    manifest, archives = _generate_archives(rng)
    tables = {
        "play_events": _generate_events(rng, PLAY, 2400),
        "down_events": _generate_events(rng, DOWN, 900),
        "play_lines": _generate_dated_lines(rng, PLAY),
        "down_lines": _generate_dated_lines(rng, DOWN),
        "user_features": cohort,
        "feature_csv": _generate_exports(rng),
        "log_manifest": manifest,
        "log_archives": archives,
    }
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        table = pa.Table.from_pylist(rows)
        for part in range(3):
            part_table = table.take(list(range(part, len(table), 3)))
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _generate_date(rng: random.Random) -> date:
    return date(2017, 3, 14) + timedelta(rng.randrange(63))


def _generate_loaded_at(rng: random.Random, day: date) -> datetime:
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return midnight + timedelta(
        rng.choice([1, 1, 2, 2, 30]), microseconds=rng.choice([-1, 0, 1])
    )


def _generate_event(rng: random.Random, kind: LogKind) -> dict:
    fields = {
        "uid": rng.choice(
            [GUEST, rng.randrange(-5, 40), rng.randrange(2**40, 2**40 + 300)]
        ),
        "device": rng.choice(DEVICES),
        "song_id": rng.choice([0, rng.randrange(40)]),
        "song_type": rng.randrange(3),
        "song_name": rng.choice(TITLES),
        "singer": rng.choice(SINGERS),
        "play_time": rng.choice([-1, 0, 86_400, 2**62, *rng.sample(range(400), 12)]),
        "song_length": rng.choice([-1, 0, 1, *rng.sample(range(100, 300), 12)]),
        "paid_flag": rng.randrange(2),
        "some_flag": rng.randrange(-1, 3),
    }
    return {name: fields[name] for name in kind.fields}


def _generate_events(rng: random.Random, kind: LogKind, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        day = _generate_date(rng)
        event = {"log_date": day} | _generate_event(rng, kind)
        row = {
            name: None if rng.random() < 0.02 else value
            for name, value in event.items()
        }
        rows += [
            row | {"loaded_at": _generate_loaded_at(rng, day)}
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    return rows


def _generate_line(rng: random.Random, kind: LogKind) -> str:
    fields = []
    for name, value in _generate_event(rng, kind).items():
        use_edge_case = name in kind.integers and rng.random() < 0.04
        text = (
            rng.choice(EDGE_CASE_NUMBERS)
            if use_edge_case
            else "" if value is None else str(value)
        )
        fields.append(rng.choice(PADDING) + text + rng.choice(PADDING))
    line = "\t".join(fields)
    return rng.choice(
        [line] * 20 + ["", line + "\t", line + "\r", BOM + line, line[:12]]
    )


def _generate_dated_lines(rng: random.Random, kind: LogKind) -> list[dict]:
    rows = [
        {"log_date": rng.choice([day] * 20 + [None]), "line": _generate_line(rng, kind)}
        | {"loaded_at": _generate_loaded_at(rng, day)}
        for day in (_generate_date(rng) for _ in range(900))
    ]
    return rows + rows[:40]


def _generate_user(rng: random.Random, uid: int) -> dict:
    churned = rng.random() < 0.35
    user = {"uid": uid}
    for feature in FEATURES:
        value = 0.0 if rng.random() < 0.3 else rng.lognormvariate(2 - churned, 1.5)
        user[feature] = int(value) if feature in INTEGER_FEATURES else value * 9000
        if feature.startswith("play_perc"):
            user[feature] = min(rng.random() * 1.1, 1.0)
    user["days_from_lastplay"] = rng.randint(1, 33 if churned else 15)
    user["days_from_lastdown"] = rng.choice([60, rng.randint(1, 33)])
    return user | {"label": churned}


def _generate_exports(rng: random.Random) -> list[dict]:
    rows = []
    for file_name in ("a.csv", "b.csv"):
        lines = ["," + ",".join(LABELLED_COLUMNS)]
        for index in range(120):
            user = _generate_user(rng, rng.choice([LARGEST, *range(-5, 150)]))
            label = rng.choice([str, str.upper, str.lower])(str(user["label"]))
            cells = [
                str(index),
                str(user["uid"]),
                *(str(float(user[f])) for f in FEATURES),
                label,
            ]
            if rng.random() < 0.3:
                edge_cases = [
                    "",
                    "nan",
                    "inf",
                    "-1.0",
                    "1.5",
                    "1e-05",
                    "2E3",
                    "1d",
                    "1,2",
                    '"3"',
                    "1e999",
                ]
                cells[rng.randrange(len(cells))] = rng.choice(edge_cases)
            line = ",".join(cells)
            lines += rng.choice(
                [[line]] * 9 + [[line + "\r"], [line[:-7]], [""], [line, line]]
            )
        rows += [
            {"file_name": file_name, "line_no": n, "line": x}
            for n, x in enumerate(lines, 1)
        ]
    return rows


def _generate_archives(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def generate_log(kind: LogKind) -> bytes:
        lines = [_generate_line(rng, kind).encode() for _ in range(40)]
        lines[3], lines[5] = lines[3] + b"\xff", b"\xed\xa0\x80" + lines[5]
        lines[7] = lines[7].replace(b"Song", chr(0xFFFD).encode())
        return b"\n".join(lines) + rng.choice([b"", b"\n", b"\r\n", b"\n\n"])

    archive_builders = [
        lambda log: None,
        lambda log: b"",
        lambda log: b"<html>503</html>",
        lambda log: archive_of(log)[:-4],
        lambda log: archive_of(log)[:300],
        lambda log: gzip.compress(log),
        lambda log: gzip.compress(make_tar(("day.log", log))[:1000]),
        lambda log: make_tar(("day.log", log)),
        lambda log: gzip.compress(make_tar()),
        lambda log: gzip.compress(make_tar(("logs", None), ("logs/day.log", log))),
        lambda log: gzip.compress(make_tar(("empty.log", b""), ("day.log", log))),
        lambda log: gzip.compress(make_tar(("long" * 60, log), ("second.log", log))),
        lambda log: archive_of(b"\n"),
        *[archive_of] * 110,
    ]
    archives = []
    for index, build_archive in enumerate(archive_builders):
        kind = rng.choice([PLAY, PLAY, DOWN])
        day = date(2017, 4, 1 + index) if index < 13 else _generate_date(rng)
        prefix = rng.choice(["daily"] * 8 + ["bulk_download", "web_player"])
        url = f"https://logs.example/{prefix}/{day:%Y%m%d}_{index}{kind.url_marker}.log.tar.gz"
        archives.append({"url": url, "content": build_archive(generate_log(kind))})
    for name in (
        "20170431_play",
        "2017041_play",
        "20170401_PLAY",
        "20170401_search",
        "x_play",
    ):
        archives.append(
            {
                "url": f"https://logs.example/{name}",
                "content": archive_of(generate_log(PLAY)),
            }
        )

    urls = [archive["url"] for archive in archives]
    entries = [
        rng.choice(PADDING) + url + rng.choice(PADDING) for url in urls[:20] + urls[22:]
    ]
    entries += [
        urls[0],
        urls[30],
        *[urls[11]] * 30,
        "",
        "  ",
        "# note_play",
        "20170402_down",
    ]
    entries += [
        "https://logs.example/20170403/latest_play",
        "https://logs.example/20170403_1_play",
    ]
    rng.shuffle(entries)
    return [
        {"line_no": 2 * n, "url": url} for n, url in enumerate(entries, 1)
    ], archives
