"""Parsing tests for log lines, manifests and CSV exports. Malformed inputs are synthetic."""

from datetime import date

import pytest

from fadeout.operators.parsing import classify_lines, with_kind, parse_events
from fadeout.schema import DOWN, FEATURES, PLAY
from fadeout.session import create_local_df
from fadeout.sources.feature_csv import HEADER, read_feature_csv, write_feature_csv
from fadeout.sources.manifest import plan_manifest, read_manifest
from tests.helpers import assert_same_rows, make_cohort
from tests.odd_tables import BOM, HARD_SPACE, LARGEST, WIDE_SPACE

# "|" is a placeholder for the tab delimiter.
PLAY_OUTCOMES = {
    "1|ar|10|0|Song|A|100|200|0": "kept",
    "1|ar|10|0|||0|200|0": "kept",
    "1|ar|10|0|Song|A|300|200|0": "kept",
    f"{LARGEST}|ar|+7|007|Song|A|1|1|-0": "kept",
    "1|ar|10|0|Song|A|100|200": "too_few_fields",
    "": "too_few_fields",
    "1|ar|10|0|Song|A|12.5|200|0": "bad_integer",
    "1|ar|10||Song|A|100|200|0": "bad_integer",
    "1|ar|10|0|Song|A|100|200|0|": "bad_integer",
    f"{BOM}1|ar|10|0|Song|A|100|200|0": "bad_integer",
    f"{LARGEST + 1}|ar|10|0|Song|A|100|200|0": "bad_integer",
    "1|ar|1_000|0|Song|A|-1|200|0": "bad_integer",
    "1|ar|1\x7f|0|Song|A|100|200|0": "bad_integer",
    "1|ar|10|0|Song|A|100|0|0": "out_of_range",
    "1|ar|10|0|Song|A|-1|200|0": "out_of_range",
}
DOWN_OUTCOMES = {
    "3|ar|11|Song|B|0": "kept",
    "-3|ar|0|||7": "kept",
    "3|ar|11|Song|B": "too_few_fields",
    "3|ar|11|Song|B|x": "bad_integer",
}


def create_log_lines_df(spark, lines):
    rows = [(None, line.replace("|", "\t"), line) for line in lines]
    return create_local_df(spark, rows, "log_date date, line string, text string")


@pytest.mark.parametrize(
    ("kind", "expected"), [(PLAY, PLAY_OUTCOMES), (DOWN, DOWN_OUTCOMES)]
)
def test_classify_lines_assigns_first_matching_outcome(spark, kind, expected):
    classified_df = classify_lines(
        with_kind(create_log_lines_df(spark, expected), kind)
    )
    assert dict(classified_df.select("text", "outcome").collect()) == expected


def test_merges_extra_fields_into_title_and_trims_whitespace(spark):
    line = f' 1 | ip |10|0|{HARD_SPACE}"Part ||Two\r |{WIDE_SPACE}A|100|200|0\r'
    assert parse_events(create_log_lines_df(spark, [line]), PLAY).collect() == [
        (None, 1, "ip", 10, 0, '"Part   Two', "A", 100, 200, 0)
    ]


def test_manifest_selects_urls_by_kind_marker_and_valid_date(spark, tmp_path):
    expected = {
        "https://logs.example/20170329_play.tar.gz": (date(2017, 3, 29), 1, True),
        "https://logs.example/bulk_download/20170512_x.tar.gz": (
            date(2017, 5, 12),
            4,
            True,
        ),
        "20170409_down": (date(2017, 4, 9), 2, True),
        "https://logs.example/20170328_play.tar.gz": (date(2017, 3, 28), None, False),
        "https://logs.example/20170401_PLAY.tar.gz": (date(2017, 4, 1), 1, False),
        "https://logs.example/20170332_play.tar.gz": (None, None, False),
        "https://logs.example/20170229_play.tar.gz": (None, None, False),
        "https://logs.example/00000401_play.tar.gz": (None, None, False),
        "https://logs.example/20170401/latest_play": (None, None, False),
        "": (None, None, False),
    }
    (tmp_path / "urls.txt").write_text(
        "".join(f"{WIDE_SPACE}{url} \r\n" for url in expected)
    )
    plan = plan_manifest(read_manifest(spark, f"{tmp_path}/urls.txt")).collect()
    assert {
        row.url: (row.log_date, row.window_id, row.selected) for row in plan
    } == expected
    assert [row.line_no for row in plan] == list(range(1, len(expected) + 1))


def test_feature_csv_round_trip_is_lossless(spark, tmp_path):
    df = make_cohort(
        spark,
        [1, 0, 1],
        play_perc_1st=[1 / 3, 1e-7, 1.0],
        play_sum_2nd=[0.0, 1.5e300, 123456789.0],
    )
    write_feature_csv(df, f"{tmp_path}/export")
    assert_same_rows(read_feature_csv(spark, f"{tmp_path}/export"), df, tolerance=0)


def test_reports_malformed_lines_in_csv_with_index_column(spark, tmp_path, caplog):
    valid_line = f"0,-5,{','.join(['12.0'] * len(FEATURES))},TRUE"
    malformed = {
        "": "field_count",
        valid_line[2:]: "field_count",
        valid_line + ",1": "field_count",
        valid_line.replace("12.0", "nan", 1): "bad_value",
        valid_line.replace("12.0", "12.5", 1): "bad_value",
        valid_line.replace("12.0", "-1.0", 1): "bad_value",
        valid_line[:-2]: "bad_value",
    }
    (tmp_path / "export.csv").write_text(
        "\n".join([f",{HEADER}\r", valid_line, *malformed, valid_line + "\r"])
    )

    df = read_feature_csv(spark, f"{tmp_path}/export.csv", report=f"{tmp_path}/report")
    assert df.collect() == [(-5, *[12] * len(FEATURES), True)] * 2
    assert (
        dict(spark.read.parquet(f"{tmp_path}/report")["line", "outcome"].collect())
        == malformed
    )
    assert f"skipped {len(malformed)} unsound" in caplog.text


def test_detects_index_column_per_file(spark, tmp_path):
    values = f"{','.join(['1'] * len(FEATURES))},True"
    (tmp_path / "a.csv").write_text(f",{HEADER}\n0,1,{values}\n2,{values}\n")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n0,3,{values}\n4,{values}\n")
    assert sorted(
        row.uid for row in read_feature_csv(spark, str(tmp_path)).collect()
    ) == [1, 4]


def test_parses_counts_without_precision_loss(spark, tmp_path):
    valid = {
        "9007199254740993.0": 2**53 + 1,
        str(LARGEST): LARGEST,
        "+007.": 7,
        "-0.0": 0,
        ".0": 0,
    }
    valid |= {"1e+16": 10**16, "1.20E1": 12, "1200e-2": 12, "0e99999999999": 0}
    invalid = [
        "12.0000000000000001",
        f"1.{'0' * 50}1",
        str(LARGEST + 1),
        "125e-1",
        "1e-999999999",
    ]
    other_fields = f"{','.join(['1'] * (len(FEATURES) - 1))},True"
    lines = [
        f"{uid},{text},{other_fields}"
        for uid, text in enumerate([*valid, *invalid, "1e19", "-1e1"])
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    df = read_feature_csv(spark, f"{tmp_path}/export.csv")
    assert_same_rows(df.select("uid", "play_freq_1st"), enumerate(valid.values()))


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",".join(["uid", *reversed(FEATURES), "label"])
    )
    with pytest.raises(ValueError, match="expected the columns"):
        read_feature_csv(spark, f"{tmp_path}/export.csv")
