"""Check job output against the reference SQL for every job that can be expressed in SQL."""

import pytest

from tests.support import assert_matches_sql
from yieldlens.queries import reporting, sql
from yieldlens.queries.catalogue import discover_jobs

JOBS = discover_jobs()


@pytest.mark.parametrize("name", [name for name in sql.names() if name in JOBS])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir, allow_empty=False)


def test_key_findings_report_expected_subjects(spark, data_dir):
    findings_df = reporting.key_findings(spark, data_dir)
    assert_matches_sql(findings_df.drop("message"), "finding_subjects", data_dir)
    assert all(
        row.message and (row.subjects in row.message) != (row.topic == "batch")
        for row in findings_df.collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_logs",
        "device_status_upsert",
        "extra_column_analysis",
        "failure_matrix",
        "pattern_analysis",
        "similar_batches",
        "stop_on_fail_savings",
        "stream_device_alerts",
        "tester_fault_recall",
    ],
)
def test_job_matches_reference_sql_with_nulls_and_duplicates(spark, data_root, name):
    if not (data_root / "odd").exists():
        pytest.skip("the sample data has no folder 'odd'")
    assert_matches_sql(
        JOBS[name](spark, str(data_root / "odd")),
        name,
        data_root / "odd",
        allow_empty=False,
    )
