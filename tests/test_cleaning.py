"""Tests for cleaning, unit conversion and audits. The corrupted values are synthetic."""

import math
from datetime import datetime

import pytest

from tests.support import at, fail, create_log_df, create_raw_log_df, rows, run, setting
from yieldlens.defaults import MISSING_TOKENS
from yieldlens.frames import create_literal_df
from yieldlens.operators import audits, cleaning
from yieldlens.operators.units import standardize_units
from yieldlens.schema import MissingColumnsError

DIRTY_LOG = [
    run(device_id="plain"),
    run(device_id="padded", result=" fail ", error_code="ERR_B03"),
    run(device_id="blank", temperature=""),
    run(device_id="token and fault", voltage="N/A", temperature="-999"),
    run(device_id="nan", voltage="NaN"),
    run(device_id="two faults", voltage="9999", temperature="-999"),
    run(device_id="fault and time", ts="not-a-time", execution_time="-1"),
    run(device_id="infinite", frequency="inf"),
    run(device_id="time and result", ts="2025-02-30 06:00:00", result="SKIP"),
    run(device_id="skipped", result="SKIP"),
    run(device_id="no result", result=None),
    fail(
        device_id="lowest",
        voltage="0.5",
        temperature="-40",
        frequency="0.5",
        execution_time="0",
    ),
    fail(
        device_id="highest",
        voltage="2.0",
        temperature="150",
        frequency="5.0",
        execution_time="10000",
    ),
]


def parse_column_values(
    spark, column, raw_values, rules=cleaning.DEFAULT_RULES
) -> dict:
    raw_df = create_raw_log_df(
        spark,
        [
            run(**{column: text, "error_code": f"E{i}"})
            for i, text in enumerate(raw_values)
        ],
    )
    parsed_values = dict(
        rows(cleaning.validate_records(raw_df, rules), "error_code", column)
    )
    return {text: parsed_values[f"E{i}"] for i, text in enumerate(raw_values)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_ascii_decimals_and_infinity_parse_as_numbers(spark, ansi):
    numbers = {
        " 1.045 ": 1.045,
        "+1": 1,
        ".95": 0.95,
        "65.": 65,
        "7.1E+01": 71,
        "\t-3\r\n": -3,
        "\v1\f": 1,
    }
    infinities = {
        "inf": math.inf,
        " -INF": -math.inf,
        "+iNfInItY": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        "1,07",
        "1.5d",
        "1.2f",
        "0x1p0",
        "1_0",
        "1.0V",
        "１.２",
        "1e",
        ".",
        " ",
        "\xa01",
        "\x001",
        "- 1",
        None,
    ]
    expected = (
        numbers
        | infinities
        | dict.fromkeys([*invalid, *MISSING_TOKENS, "NAN", "infinit"])
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert parse_column_values(spark, "voltage", expected) == expected


def test_timestamps_must_be_valid_and_match_the_full_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2025",
        "2025-01-01",
        "2025-1-1 0:0:0",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        None,
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert parse_column_values(spark, "ts", expected) == expected


def test_custom_timestamp_pattern_preserves_times_in_dst_gap(spark):
    expected = {"09.03.2025 02:30": datetime(2025, 3, 9, 2, 30)}
    expected |= dict.fromkeys(
        ["30.02.2025 02:30", "2025-03-09 02:30:00", "09.03.2025 02:30:15", "", None]
    )
    assert (
        parse_column_values(
            spark,
            "ts",
            expected,
            cleaning.CleaningRules(timestamp_pattern="dd.MM.yyyy HH:mm"),
        )
        == expected
    )


def test_normalize_result_trims_unicode_whitespace_and_uppercases(spark):
    raw_values = [
        "pass",
        "\u3000Fail\xa0",
        "FAIL\t\n",
        "FA IL",
        "PASSED",
        "ＰＡＳＳ",
        "\u200bPASS",
        "N/A",
        None,
    ]
    normalized_df = cleaning.normalize_result(
        create_raw_log_df(spark, [run(result=text) for text in raw_values])
    )
    assert rows(normalized_df, "result") == [("FAIL",), ("FAIL",), ("PASS",)]


def test_record_is_counted_only_under_first_reject_reason(spark):
    raw_df = create_raw_log_df(spark, DIRTY_LOG)
    assert rows(cleaning.cleaning_report(raw_df)) == [(3, 3, 1, 2, 9, 4)]
    assert rows(cleaning.clean_logs(raw_df), "device_id") == [
        ("highest",),
        ("lowest",),
        ("padded",),
        ("plain",),
    ]


def test_rejected_rows_preserve_raw_values_and_duplicates(spark):
    raw_df = create_raw_log_df(
        spark, [run(voltage="N/A", result=" pass ", batch_id="None")] * 2 + [run()]
    )
    rejected = rows(
        cleaning.rejected_rows(raw_df), "voltage", "result", "batch_id", "reject_reason"
    )
    assert rejected == [("N/A", " pass ", "None", "missing_values")] * 2


def test_only_exact_missing_tokens_become_null(spark):
    raw_values = [*MISSING_TOKENS, None, " N/A", "none"]
    log_df = cleaning.clean_logs(
        create_raw_log_df(
            spark, [run(batch_id=text, error_code=text) for text in raw_values]
        )
    )
    assert rows(log_df, "batch_id", "error_code") == [(None, "")] * 20 + [
        (" N/A", " N/A"),
        ("none", "none"),
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="voltage, result"):
        cleaning.clean_logs(create_raw_log_df(spark, []).drop("voltage", "result"))


def test_extra_columns_pass_through(spark):
    raw_df = create_raw_log_df(spark, [run()]).selectExpr("'N/A' AS `site.name`", "*")
    log_df = cleaning.clean_logs(raw_df)
    assert log_df.columns == raw_df.columns
    assert log_df.first()["site.name"] == "N/A"


def test_limits_are_configurable(spark):
    raw_df = create_raw_log_df(spark, [run(voltage=3.3), run(voltage=1.05)])
    assert rows(
        cleaning.clean_logs(raw_df, cleaning.CleaningRules({"voltage": (3.0, 3.6)})),
        "voltage",
    ) == [(3.3,)]


def test_cleaning_is_idempotent(spark):
    log_df = cleaning.clean_logs(create_raw_log_df(spark, DIRTY_LOG))
    assert rows(cleaning.clean_logs(log_df)) == rows(log_df)


@pytest.mark.parametrize(
    "column, rescued, still_invalid",
    [
        (
            "voltage",
            {"1.045V": 1.045, "999 mV": 0.999, "1043": 1.043},
            ["999", "9999", "2.001", "1,07", "1 MV", "3 V"],
        ),
        (
            "temperature",
            {"65.5°C": 65.5, "149°F": 65, "423.15 K": 150},
            ["300", "1.2f", "-273.1", "°C"],
        ),
        (
            "frequency",
            {"2.6 GHz": 2.6, "2600": 2.6, "2.4e9Hz": 2.4},
            ["0", "999", "5.01", "2.6 V", "inf"],
        ),
        (
            "execution_time",
            {"120.5ms": 120.5, "1.5 s": 1500},
            ["65535", "1.5d", "1 min", None],
        ),
    ],
)
def test_readings_in_other_units_are_converted(spark, column, rescued, still_invalid):
    raw_df = create_raw_log_df(
        spark,
        [
            run(**{column: text, "device_id": text})
            for text in [*rescued, *still_invalid]
        ],
    )
    log_df = cleaning.clean_logs(standardize_units(raw_df))
    assert dict(rows(log_df, "device_id", column)) == rescued


def test_conversions_are_recorded_and_valid_records_are_unchanged(spark):
    raw_df = create_raw_log_df(
        spark, [run(voltage=" +1.05"), run(voltage="1043", temperature="300K")]
    )
    assert rows(standardize_units(raw_df), "voltage", "converted") == [
        (" +1.05", None),
        ("1.043", "voltage from mV, temperature from K"),
    ]


def test_limit_audit_checks_each_reading_independently(spark):
    raw_values = [None, "NaN", "OVLD", "-inf", "0.99", "1.0", "1.1", "1.11"]
    raw_df = create_raw_log_df(
        spark,
        [
            run(test_name=None if text else "N/A", voltage=text, ts="?")
            for text in raw_values
        ],
    )
    limit_rows = [("voltage", 1.0, 1.1), ("Voltage", 0.0, 9.0)]
    limits_df = create_literal_df(
        spark, limit_rows, "feature string, lo double, hi double"
    )
    assert rows(audits.reading_limit_audit(raw_df, limits_df)) == [
        ("", "voltage", 8, 2, 1, 2, 1, 2)
    ]


def test_repeated_run_audit_distinguishes_duplicates_from_conflicts(spark):
    duplicate_runs = [
        run(batch_id=None, temperature=0.0),
        run(batch_id=None, temperature=-0.0),
    ]
    conflicting_runs = [run(ts=at(hours=1)), fail(ts=at(hours=1)), fail(ts=at(hours=1))]
    log_df = create_log_df(
        spark,
        [
            *duplicate_runs,
            *conflicting_runs,
            run(ts=at(hours=2)),
            *[run(device_id=None)] * 2,
        ],
    )
    actual = rows(
        audits.repeated_run_audit(log_df),
        "copies",
        "versions",
        "failures",
        "is_conflict",
    )
    assert actual == [(2, 1, 0, False), (3, 2, 2, True)]


def test_identifier_variants_map_to_most_common_spelling(spark):
    batch_ids = ["LOT-1"] * 3 + ["lot-1", "LOT-1\xa0", "LOT-2", None]
    log_df = create_log_df(
        spark, [run(batch_id=batch_id, device_id="lot-2") for batch_id in batch_ids]
    )
    assert rows(audits.identifier_variants(log_df)) == [
        ("batch_id", "LOT-1\xa0", 1, "LOT-1", 3),
        ("batch_id", "lot-1", 1, "LOT-1", 3),
    ]


def test_logging_gap_must_exceed_threshold(spark):
    timestamps = [
        at(hours=1),
        at(hours=7),
        at(hours=7),
        at(hours=13, seconds=36),
        at(hours=14),
    ]
    log_df = create_log_df(spark, [run(ts=ts) for ts in timestamps])
    assert rows(audits.logging_gaps(log_df)) == [
        (at(hours=7), at(hours=13, seconds=36), 6.01)
    ]
