"""Test that the range-partitioned operators match a global sort, including on skewed keys and values."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_log_df,
    rows,
    run,
    runs,
    setting,
)
from yieldlens.frames import create_literal_df
from yieldlens.operators import distributions, ordering, sequences, trends
from yieldlens.queries.inputs import load_clean_log
from yieldlens.storage.scratch import materialize


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing, which would merge the small test partitions into one."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_row_numbering_distributes_duplicate_rows_across_partitions(spark):
    rng = random.Random(1)
    random_records = [
        run(ts=at(minutes=rng.randrange(999)), device_id=rng.choice([None, "a", "B"]))
        for _ in range(900)
    ]
    records = rng.sample(
        random_records + [run(ts=at(hours=5)), run(ts=at(hours=9))] * 450, 1800
    )
    numbered_df = trends.chronological_log(
        create_log_df(spark, records), max_rows_per_task=200
    )
    expected = sorted(
        ((r["ts"], r["device_id"]) for r in records), key=lambda r: (r[0], r[1] or "")
    )
    assert rows(numbered_df, "row_no", "ts", "device_id") == [
        (i, *row) for i, row in enumerate(expected)
    ]
    assert (
        max(
            spark.read.parquet(part_file).count()
            for part_file in numbered_df.inputFiles()
        )
        < 450
    )


def test_running_sums_and_adjacent_rows_cross_partition_boundaries(spark):
    keys = sorted(random.Random(2).sample(range(10_000), 300))
    df = create_literal_df(spark, zip(reversed(keys)), "k bigint")
    sliced_df = materialize(ordering.with_range_slices(df, ["k"]))
    assert sliced_df.select(ordering.SLICE_COLUMN).distinct().count() == 8
    sums_df = ordering.running_sums(sliced_df, ["k"], {"so_far": col("k")})
    assert rows(sums_df) == [
        (k, running_sum, sum(keys)) for k, running_sum in zip(keys, accumulate(keys))
    ]
    adjacent_df = ordering.with_adjacent_rows(df, ["k"], ["k"])
    assert rows(adjacent_df, "k", "previous.k", "next.k") == list(
        zip(keys, [None, *keys], [*keys[1:], None])
    )


def test_quartiles_from_counts_match_quartiles_of_raw_values(spark):
    rng = np.random.default_rng(3)
    groups = {
        f"size {n}": rng.normal(0, 50, n).round(1) for n in (1, 2, 3, 4, 5, 6, 7, 500)
    }
    groups |= {
        "one slice": 100 + rng.random(400) * 1e-6,
        "mostly zero": np.array([0.0] * 75 + [100.0] * 26),
    }
    counts = [
        (g, v, n)
        for g, values in groups.items()
        for v, n in zip(*np.unique(values, return_counts=True))
    ]
    quartiles_df = distributions.quartiles_from_counts(
        create_literal_df(spark, counts, "g string, value double, n bigint"), ["g"]
    )
    assert_same_rows(
        quartiles_df,
        [(g, *np.quantile(values, [0.25, 0.5, 0.75])) for g, values in groups.items()],
    )


def test_rate_distribution_computes_box_plot_statistics(spark):
    log_df = create_log_df(
        spark, [r for n in (0, 1, 2, 3, 4, 10) for r in runs(10, n, device_id=f"D{n}")]
    )
    assert rows(distributions.rate_distribution(log_df)) == [
        ("Scan", 6, 12.5, 25.0, 37.5, 0.0, 40.0, 1)
    ]


def test_outliers_match_reference_when_peer_groups_exceed_task_limit(spark, data_dir):
    outliers_df = distributions.batch_reading_outliers(
        load_clean_log(spark, data_dir), max_peers_per_task=100
    )
    assert_matches_sql(
        outliers_df, "batch_reading_outliers", data_dir, allow_empty=False
    )


@pytest.mark.parametrize("seed", range(3))
def test_streaks_bursts_and_retests_match_sequential_reference(spark, seed):
    rng = random.Random(seed)
    records = [
        (
            rng.choice(["hot", f"D{rng.randrange(60)}"]),
            at(minutes=10 * rng.randrange(600)),
            message_id,
            result,
        )
        for message_id, result in enumerate(
            rng.choices(["PASS", "FAIL"], [1, 2 + seed], k=3000)
        )
    ]
    records += [
        ("dense", at(minutes=rng.randrange(150)), -i, rng.choice(["PASS", "FAIL"]))
        for i in range(1, 400)
    ]
    records += [
        ("stuck clock", at(), -i, "PASS" if i == 500 * seed else "FAIL")
        for i in range(400, 2000)
    ]
    messages_df = create_literal_df(
        spark,
        records,
        "device_id string, ts timestamp_ntz, message_id bigint, result string",
    )
    messages_df = messages_df.selectExpr(
        "*", "'Scan' AS test_name", "device_id AS batch_id", "1D AS temperature"
    )

    streaks, bursts, retests = [], [], []
    for device_id, history in groupby(sorted(records), key=lambda r: r[0]):
        history = list(history)
        for result, streak in groupby(history, key=lambda r: r[3]):
            if result == "FAIL" and len(streak := list(streak)) >= 3:
                first, last = streak[0], streak[-1]
                streaks.append(
                    (
                        device_id,
                        first[2],
                        first[1],
                        last[1],
                        len(streak),
                        last is history[-1],
                    )
                )
        for (_, ts, message_id, result), next_run in zip(history, [*history[1:], None]):
            if result == "FAIL":
                gap_seconds = next_run and (next_run[1] - ts).total_seconds()
                retest = (
                    (*next_run[2:], gap_seconds)
                    if next_run and gap_seconds <= 86400
                    else (None, None, None)
                )
                retests.append((message_id, device_id, "Scan", ts, *retest))
                if (
                    bursts
                    and bursts[-1][0] == device_id
                    and (ts - bursts[-1][2]).total_seconds() <= 1800
                ):
                    bursts[-1][2:4] = ts, bursts[-1][3] + 1
                else:
                    bursts.append([device_id, ts, ts, 1, 1.0])

    assert_same_rows(sequences.failure_streaks(messages_df), streaks)
    assert_same_rows(sequences.failures_with_retests(messages_df), retests)
    assert_same_rows(
        sequences.failure_bursts(sequences.failure_spans(messages_df)),
        [b for b in bursts if b[3] >= 3],
    )
