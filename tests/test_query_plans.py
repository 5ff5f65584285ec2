"""Tests for the physical plan properties that determine how the jobs scale to large logs."""

import re

import pytest
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id

from tests.support import (
    DEFAULT_RUN,
    assert_matches_sql,
    create_log_df,
    rows,
    run,
    setting,
)
from yieldlens.operators import devices, rates
from yieldlens.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    deduplicate_rows,
    join_lookup,
)
from yieldlens.queries.catalogue import discover_jobs
from yieldlens.sources.deliveries import parse_files
from yieldlens.sources.parquet import read_table
from yieldlens.storage.scratch import materialize

JOBS = discover_jobs()

SINGLE_PASS_JOBS = [
    "anomalous_batches",
    "approx_device_counts",
    "approx_rolling_devices",
    "batch_comparison",
    "category_summary",
    "cofailing_tests",
    "elevated_bins",
    "error_code_spikes",
    "error_spikes",
    "executive_summary",
    "failure_by_condition",
    "failure_matrix",
    "feature_correlations",
    "outlier_devices",
    "rate_distribution",
    "rate_vs_group_mean",
    "reading_drift",
    "temperature_threshold",
    "top_outlier_devices",
]


def collect_executed_nodes(df) -> list:
    """Run the query and return its executed plan nodes, excluding those under a reused exchange or subquery."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                seq.apply(i)
                for seq in (node.children(), node.subqueries())
                for i in range(seq.size())
            ]
    return nodes


def find_archive_scans(nodes) -> list:
    return [
        node
        for node in nodes
        if node.nodeName().startswith("Scan") and "result#" in node.output().toString()
    ]


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_scans_archive_once_without_python_udfs_or_nested_loop_joins(
    spark, data_dir, name
):
    nodes = collect_executed_nodes(JOBS[name](spark, data_dir))
    assert len(find_archive_scans(nodes)) == 1
    assert not [
        node.nodeName()
        for node in nodes
        if re.search("Python|Pandas|NestedLoop|Cartesian", node.nodeName())
    ]


def test_cleaning_parses_each_value_once_and_does_not_shuffle(spark, data_dir):
    nodes = collect_executed_nodes(JOBS["clean_logs"](spark, data_dir))
    plan = "\n".join(node.simpleString(1000) for node in nodes)
    assert plan.count("RLIKE") == 5
    assert not re.search("Exchange|Sort", plan)


def test_prunes_unused_columns(spark, data_dir):
    (scan,) = find_archive_scans(
        collect_executed_nodes(JOBS["anomalous_batches"](spark, data_dir))
    )
    assert not re.search("device_id|test_name|error_code", scan.output().toString())


def test_filters_out_passing_runs_before_parsing_readings(spark, data_dir):
    bottom_up_nodes = [
        node.simpleString(1000)
        for node in collect_executed_nodes(JOBS["extract_failures"](spark, data_dir))
    ][::-1]
    plan = "\n".join(bottom_up_nodes)
    assert plan.index("= FAIL") < plan.index("RLIKE")


def test_join_broadcasts_small_lookup_and_salts_hot_key_for_large_lookup(spark):
    runs_df = spark.range(16_000, numPartitions=16).select(
        greatest(col("id") % 10 - 5, lit(0)).alias("key")
    )
    lookup_df = materialize(spark.range(4).selectExpr("id AS key", "id * 10 AS value"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        broadcast_df = join_lookup(runs_df, lookup_df, ["key"], "left")
        assert "BroadcastHashJoin" in [
            node.nodeName() for node in collect_executed_nodes(broadcast_df)
        ]
        with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"), setting(
            spark, "spark.sql.adaptive.enabled", "false"
        ):
            salted_df = join_lookup(runs_df, lookup_df, ["key"], "left")
            assert rows(salted_df) == rows(broadcast_df)
            assert (
                salted_df.where("key = 0")
                .select(spark_partition_id())
                .distinct()
                .count()
                > 2
            )
            (explode_node,) = [
                node
                for node in collect_executed_nodes(salted_df)
                if node.nodeName() == "Generate"
            ]
            # The hot key holds 60% of the rows, or five of eight tasks, so it gets five salts.
            # The other three keys are not replicated.
            assert explode_node.metrics().apply("numOutputRows").value() == 5 + 3


def test_hot_key_salt_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    runs_df = session.range(6400, numPartitions=64).selectExpr("int(id < 0) AS key")
    salted_df = join_lookup(runs_df, materialize(session.range(2).toDF("key")), ["key"])
    partition_sizes = rows(salted_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        len(partition_sizes) > 30 and sum(count for (count,) in partition_sizes) == 6400
    )


def count_rows_per_partition(df) -> list[int]:
    return [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]


def test_stop_on_fail_savings_repartitions_before_deduplicating(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        devices,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    columns = {name: lit(value) for name, value in DEFAULT_RUN.items()} | {
        "device_id": expr("string(id % 600000)")
    }
    log_df = materialize(spark.range(700_000, numPartitions=1).withColumns(columns))
    assert rows(devices.stop_on_fail_savings(log_df), "test_name", "runs") == [
        ("Scan", 600_000)
    ]
    bottom_up_nodes = [
        node.nodeName() for node in collect_executed_nodes(materialized_dfs[0])
    ][::-1]
    assert bottom_up_nodes.index("Exchange") < bottom_up_nodes.index("HashAggregate")
    assert max(count_rows_per_partition(materialized_dfs[0])) < 100_000


def test_stop_on_fail_savings_matches_reference_with_many_partitions(spark, data_dir):
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        savings_df = devices.stop_on_fail_savings(
            JOBS["clean_logs"](spark, data_dir), runs_per_task=2000
        )
        assert_matches_sql(
            savings_df, "stop_on_fail_savings", data_dir, allow_empty=False
        )


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size, numPartitions=2).toDF("key")
    lookup_df = materialize(df.where("key % 2 = 0").withColumn("value", lit(1)))
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        for result_df in deduplicate_rows(df, 1000), join_lookup(
            df, lookup_df, ["key"], "left", 1000
        ):
            partition_sizes = count_rows_per_partition(result_df)
            assert sum(partition_sizes) == size and max(partition_sizes) < 1250


def test_deduplicate_rows_combines_hot_duplicates_before_shuffle(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "double(least(id, 1000)) AS reading"
    )
    deduplicated_df = deduplicate_rows(df, 1000)
    shuffles = [
        node
        for node in collect_executed_nodes(deduplicated_df)
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles)
        == 1000 + 4
    )
    assert rows(deduplicated_df) == [(float(reading),) for reading in range(1001)]


@pytest.mark.parametrize("copies", [0, 1, 100])
def test_deduplicate_rows_matches_distinct_equality_semantics(spark, copies):
    edge_cases = [run(execution_time=value) for value in (0.0, float("nan"), None)] + [
        run(device_id=None, batch_id="X")
    ]
    other_records = [
        run(execution_time=-0.0),
        run(device_id="X", batch_id=None),
        *[run(voltage=i / 9) for i in range(50)],
    ]
    log_df = create_log_df(
        spark, edge_cases * 2 * copies + other_records * bool(copies)
    )
    assert (
        len(deduplicate_rows(log_df, 20).collect())
        == log_df.distinct().count()
        == 55 * bool(copies)
    )


def test_failure_matrix_distributes_batches_without_broadcast_or_aqe(
    spark, monkeypatch
):
    counts_df = spark.range(200).selectExpr(
        "string(id) batch_id", "string(id % 5) test_name", "2L total", "1L failures"
    )
    expected = sorted(
        (str(t), str(b), 50.0 if b % 5 == t else None)
        for t in range(5)
        for b in range(200)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            matrix_df = rates.failure_matrix(counts_df)
            assert matrix_df.select(spark_partition_id()).distinct().count() >= 4
            assert rows(matrix_df, "test_name", "batch_id", "failure_pct") == expected
    monkeypatch.setattr(rates, "_TESTS_PER_BLOCK", 2)
    assert (
        rows(rates.failure_matrix(counts_df), "test_name", "batch_id", "failure_pct")
        == expected
    )


def test_parse_files_scans_input_once_without_shuffle(spark, data_dir):
    node_names = [
        node.nodeName()
        for node in collect_executed_nodes(
            parse_files(read_table(spark, data_dir, "log_files"))
        )
    ]
    assert [
        name.split()[0] for name in node_names if re.search("Scan|Exchange", name)
    ] == ["Scan"]


@pytest.mark.parametrize(
    "name, table, copies",
    [
        ("key_findings", "test_logs", 0),
        ("pattern_analysis", "test_logs", 0),
        ("chronological_log", "test_logs", 1),
        ("write_report_tables", "test_logs", 1),
        ("process_log_files", "log_files", 1),
        ("read_logs", "log_files", 1),
    ],
)
def test_jobs_that_write_tables_read_input_once_and_materialize_it_at_most_once(
    spark, data_dir, monkeypatch, name, table, copies
):
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    monkeypatch.setattr(dataframe_cls, "persist", None)
    result_df = JOBS[name](spark, data_dir)
    assert (
        sum(
            any(table in uri for uri in df.inputFiles())
            for df in [*written_dfs, result_df]
        )
        == 1
    )
    assert sum("temperature" in df.columns for df in written_dfs) == copies


@pytest.mark.parametrize(
    "name",
    [
        "anomalous_batch_causes",
        "batch_reading_outliers",
        "condition_adjusted_batches",
        "duration_zscores",
        "outlier_device_history",
        "repeated_run_audit",
        "stream_category_windows",
        "stream_device_alerts",
        "stream_retest_tracking",
    ],
)
def test_results_match_reference_with_broadcast_disabled(spark, data_dir, name):
    with setting(spark, MAX_BROADCAST_BYTES_KEY, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
