"""Tests for reading CSV from a deliveries table and from disk. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import substring_index

from tests.support import (
    CSV_HEADER_LINE,
    to_csv_text,
    create_deliveries_df,
    fail,
    sort_rows,
    rows,
    run,
)
from yieldlens.defaults import MISSING_TOKENS
from yieldlens.operators.anomalies import anomalous_batches
from yieldlens.operators.cleaning import clean_logs
from yieldlens.schema import CSV_HEADERS, LOG_COLUMNS
from yieldlens.sources.csv_files import parse_csv_files, read_csv_logs
from yieldlens.sources.deliveries import parse_files, read_logs, refused_files

EDGE_CASE_VALUES = [
    "a",
    "",
    " ",
    " b ",
    "N/A",
    "x,y",
    '"',
    '""',
    'say "hi"',
    "1\n2",
    "1\r\n\r\n2",
    "c:\\",
    "µ😀",
    ",\n,",
]


def generate_csv_files(seed: int, count: int) -> tuple[list[str], list[tuple]]:
    """Generate CSV strings in all supported layouts, along with the expected rows prefixed by ``file_id``."""
    rng = random.Random(seed)
    csv_texts, expected = [], []
    for file_id in range(count):
        header = rng.sample([*CSV_HEADERS, "Note, free", "Result"], 12)
        buffer = io.StringIO(rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"]), newline="")
        buffer.seek(0, io.SEEK_END)
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(header)
        for _ in range(rng.randrange(12)):
            record = rng.choice(
                [
                    header,
                    *[rng.choices(EDGE_CASE_VALUES, k=k) for k in (1, 7, 12, 12, 12)],
                ]
            )
            writer.writerow(record)
            buffer.write(rng.choice(["", "", line_ending]))
            values = [(record + [""] * 12)[header.index(name)] for name in CSV_HEADERS]
            expected.append(
                (
                    file_id,
                    *[None if value in MISSING_TOKENS else value for value in values],
                )
            )
        csv_texts.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))
    return csv_texts, sort_rows(expected)


def write_files(output_dir, csv_texts) -> str:
    for file_id, text in enumerate(csv_texts):
        (output_dir / f"{file_id}.csv").write_bytes(text.encode())
    return str(output_dir)


def read_in_splits(
    spark, input_dir: str, max_whole_file_bytes: int, split_bytes: int
) -> list[tuple]:
    """Read the output of :func:`write_files` with the given split size, prefixing each record with its file ID."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    parsed_df = parse_csv_files(session, input_dir, max_whole_file_bytes).filter(
        "is_record"
    )
    return rows(
        parsed_df.select(substring_index("file_name", ".", 1).cast("int"), *LOG_COLUMNS)
    )


def read_with_python_csv(csv_texts) -> list[tuple]:
    """Parse CSV strings with Python's ``csv`` module as a reference. Assumes the standard header."""
    csv.field_size_limit(1 << 30)
    return sort_rows(
        (
            file_id,
            *[
                None if value in MISSING_TOKENS else value
                for value in (record + [""] * 10)[:10]
            ],
        )
        for file_id, text in enumerate(csv_texts)
        for record in filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:])
    )


def test_deliveries_round_trip(spark):
    csv_texts, expected = generate_csv_files(seed=1, count=150)
    assert rows(read_logs(create_deliveries_df(spark, csv_texts))) == expected


@pytest.mark.parametrize("max_whole_file_bytes", [0, 400, 1 << 20])
def test_files_round_trip_regardless_of_splits(spark, tmp_path, max_whole_file_bytes):
    csv_texts, expected = generate_csv_files(seed=2, count=24)
    assert (
        read_in_splits(
            spark,
            write_files(tmp_path, csv_texts),
            max_whole_file_bytes,
            split_bytes=250,
        )
        == expected
    )


REJECTION_MESSAGES = {
    "": "the file is empty",
    "\ufeff\r\n\n": "the file is empty",
    CSV_HEADER_LINE.replace("Voltage", "voltage").replace(
        ",Result", ""
    ): "missing columns: Voltage, Result",
    f"{CSV_HEADER_LINE}\n1,2\n{',' * 10}\n": "a record has more fields than the header",
    f'{CSV_HEADER_LINE}\n1,2,3,4,5,"6\n",7,8,9,10,11': "a record has more fields than the header",
    f'{CSV_HEADER_LINE}\n"{"," * 20}",2': None,
    CSV_HEADER_LINE: None,
}


def test_rejected_deliveries_are_reported_and_produce_no_records(spark):
    deliveries_df = create_deliveries_df(spark, REJECTION_MESSAGES)
    assert rows(parse_files(deliveries_df), "file_id", "refusal") == list(
        enumerate(REJECTION_MESSAGES.values())
    )
    assert rows(read_logs(deliveries_df), "file_id", "device_id") == [(5, "2")]
    assert rows(
        refused_files(parse_files(deliveries_df)), "file_id", "missing_columns"
    )[2] == (2, ["Voltage", "Result"])


@pytest.mark.parametrize("max_whole_file_bytes", [0, 1 << 20])
def test_files_are_rejected_for_the_same_reasons_as_deliveries(
    spark, tmp_path, max_whole_file_bytes
):
    parsed_df = parse_csv_files(
        spark, write_files(tmp_path, REJECTION_MESSAGES), max_whole_file_bytes
    )
    expected = [
        (f"{file_id}.csv", message)
        for file_id, message in enumerate(REJECTION_MESSAGES.values())
    ]
    assert rows(parsed_df.select("file_name", "refusal").distinct()) == expected
    assert parsed_df.filter("is_record").count() == 1


@pytest.mark.parametrize(
    "max_whole_file_bytes", [0, 1 << 30], ids=["line by line", "whole"]
)
def test_unescaped_quotes_and_large_field_match_python_csv_reader(
    spark, tmp_path, max_whole_file_bytes
):
    bodies = [
        't1,5" wafer\n' + "t2,plain\n" * 100,
        't1,5" wafer\nt2,plain\nt3,6" wafer\n',
        't1,5" wafer\nt2,"two\nlines"\nt3,6" wafer,"again ""two""\r\n\r\nlines",8"\nt4,plain',
        't1,"' + f'{"x" * 1000},""\n' * 18_000 + '",closed\nt2,plain\n',
    ]
    csv_texts = [f"{CSV_HEADER_LINE}\n{body}" for body in bodies]
    actual = read_in_splits(
        spark,
        write_files(tmp_path, csv_texts),
        max_whole_file_bytes,
        split_bytes=1 << 20,
    )
    assert actual == read_with_python_csv(csv_texts)


def test_whole_file_and_line_by_line_parsing_agree_on_fuzzed_quotes(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', '"', ',"', '""', ",", "\n", "\n", "\n", "\r\n", "ab", "c" * 40]
    csv_texts = [
        f"{CSV_HEADER_LINE}{',' * 60}\n"
        + "".join(rng.choices(tokens, k=rng.randrange(90)))
        for _ in range(60)
    ]
    csv_texts.append(f'{CSV_HEADER_LINE}\nt1,"never closed\n' + "t2,plain\n" * 100)
    whole_file_rows = rows(read_logs(create_deliveries_df(spark, csv_texts)))
    assert sum(file_id == 60 for file_id, *_ in whole_file_rows) == 101
    assert (
        read_in_splits(spark, write_files(tmp_path, csv_texts), 0, split_bytes=100)
        == whole_file_rows
    )


@pytest.mark.parametrize(
    "file_name, pack", [("bay.csv", bytes), ("bay.csv.gz", gzip.compress)]
)
def test_extra_column_is_available_to_downstream_operators(
    spark, tmp_path, file_name, pack
):
    records = [*[run(batch_id=f"B{i}") for i in range(8)], fail(batch_id="bad")]
    header, *lines = to_csv_text(records).splitlines()
    lines_with_site = [
        f"Site,{header}",
        *[f"north,{line}" for line in lines],
        *[f'"south",{line}' for line in lines[1:]],
    ]
    (tmp_path / file_name).write_bytes(pack("\n".join(lines_with_site).encode()))
    (tmp_path / "plain.csv").write_text(to_csv_text([run()]))
    log_df = clean_logs(read_csv_logs(spark, str(tmp_path), extra_columns=["Site"]))
    assert rows(log_df.groupBy("Site").count()) == [
        (None, 1),
        ("north", 9),
        ("south", 8),
    ]
    assert rows(
        anomalous_batches(log_df, flagged_only=True, by=["Site"]), "Site", "batch_id"
    ) == [("north", "bad")]


def test_long_fields_are_not_truncated(spark):
    stack_trace = 'frame "7",\n' * 100_000
    assert rows(
        read_logs(
            create_deliveries_df(spark, [to_csv_text([run(error_code=stack_trace)])])
        ),
        "error_code",
    ) == [(stack_trace,)]


def test_reads_subdirectories_special_character_names_and_compressed_files(
    spark, tmp_path
):
    (tmp_path / "bay 1").mkdir()
    (tmp_path / "bay 1" / "a+b 100% µ.csv").write_text(
        to_csv_text([run(device_id="A")])
    )
    (tmp_path / "old.csv.gz").write_bytes(
        gzip.compress(to_csv_text([run(device_id="B")]).encode())
    )
    (tmp_path / "void.csv.gz").write_bytes(gzip.compress(b""))
    actual = rows(read_csv_logs(spark, str(tmp_path)), "file_name", "device_id")
    assert actual == [("a+b 100% µ.csv", "A"), ("old.csv.gz", "B")]
    assert rows(parse_csv_files(spark, str(tmp_path)), "refusal") == [
        (None,),
        (None,),
        ("the file is empty",),
    ]


def test_missing_path_raises_but_empty_directory_does_not(spark, tmp_path):
    assert parse_csv_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        parse_csv_files(spark, str(tmp_path / "*.csv"))
