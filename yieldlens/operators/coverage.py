"""Test coverage analysis: which tests detect the same failing devices.

Each device is first aggregated into a *profile*: the sets of tests it ran and failed. Profile size is
bounded by the test program, and devices with identical profiles are grouped together, so downstream
work does not scale with the number of devices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from yieldlens.frames import create_literal_df
from yieldlens.functions.numeric import percentage
from yieldlens.functions.outcomes import is_failure
from yieldlens.operators.errors import extract_failures
from yieldlens.operators.reshaping import where_present
from yieldlens.storage.scratch import materialize


def device_profiles(log: DataFrame) -> DataFrame:
    """Return the distinct pairs of sorted ``ran`` and ``failed`` arrays, with a ``devices`` count for each."""
    test_columns = {
        "ran": col("test_name"),
        "failed": when(is_failure(), col("test_name")),
    }
    return (
        where_present(log, "device_id", "test_name")
        .groupBy("device_id")
        .agg(
            *[
                sort_array(collect_set(test)).alias(name)
                for name, test in test_columns.items()
            ]
        )
        .groupBy("ran", "failed")
        .agg(count("*").alias("devices"))
    )


def cofailing_tests(log: DataFrame) -> DataFrame:
    """Compute co-failure counts and lift for each pair of tests, over the devices that ran both.

    A ``lift`` well above 1 means the tests fail together, which suggests a shared cause or a redundant test.
    """
    device_count = col("devices")
    failed_a, failed_b = (
        array_contains("failed", col(test)) for test in ("test_a", "test_b")
    )
    outcomes = {
        "failed_a": failed_a,
        "failed_b": failed_b,
        "failed_both": failed_a & failed_b,
    }
    later_tests = F.slice("ran", col("position") + 2, size("ran"))
    marginal_product = col("failed_a").cast("double") * col("failed_b")
    return (
        device_profiles(log)
        .select("*", posexplode("ran").alias("position", "test_a"))
        .withColumn("test_b", explode(later_tests))
        .groupBy("test_a", "test_b")
        .agg(
            F.sum(device_count).alias("devices"),
            *[
                F.sum(when(failed, device_count).otherwise(0)).alias(name)
                for name, failed in outcomes.items()
            ],
        )
        .withColumn(
            "lift",
            try_divide(
                col("failed_both").cast("double") * device_count, marginal_product
            ),
        )
    )


def greedy_test_order(log: DataFrame) -> DataFrame:
    """Order the tests so that each detects the most failing devices not covered by earlier tests.

    Uses greedy set cover, stopping once all failing devices are covered, so any omitted tests are redundant.
    """
    profiles = materialize(device_profiles(extract_failures(log)).drop("ran"))
    steps, selected_tests, covered_devices = [], [], 0
    while best_test := _select_next_test(profiles, selected_tests):
        selected_tests.append(best_test.test_name)
        covered_devices += best_test.devices
        steps.append(
            (
                len(selected_tests),
                best_test.test_name,
                best_test.devices,
                covered_devices,
            )
        )
    schema = "step int, test_name string, new_devices bigint, caught_devices bigint"
    test_order = create_literal_df(log.sparkSession, steps, schema)
    return test_order.withColumn(
        "coverage_pct", percentage("caught_devices", lit(covered_devices))
    )


def _select_next_test(profiles: DataFrame, selected_tests: list[str]):
    return (
        profiles.filter(
            ~arrays_overlap("failed", lit(selected_tests).cast("array<string>"))
        )
        .withColumn("test_name", explode("failed"))
        .groupBy("test_name")
        .agg(F.sum("devices").alias("devices"))
        .orderBy(desc("devices"), "test_name")
        .first()
    )
