"""Build the twelve sections of the engineering report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from yieldlens.operators import anomalies, errors, findings, rates, spikes
from yieldlens.plans.analysis import SUMMARIES, Analysis, Tables
from yieldlens.storage.results import row_counts


def build_report_sections(analysis: Analysis, cleaning_report_df: DataFrame) -> Tables:
    """Return one table per section, in report order."""
    analysis.prepare(*SUMMARIES, "device_scores")
    bin_rates_df = analysis.condition_rates
    correlations_df = analysis.correlations
    batches_df = analysis.batch_scores
    elevated_bins_df = findings.elevated_bins(
        bin_rates_df, rates.pooled_rate(analysis.daily_test_counts)
    )
    return {
        "executive_summary": findings.executive_summary(analysis.log),
        "cleaning_report": cleaning_report_df,
        "top_errors": errors.top_errors(analysis.error_summary, k=10),
        "category_summary": analysis.category_summary,
        "worst_test": rates.worst_test(analysis.daily_test_counts),
        "temperature_correlation": findings.temperature_correlation(
            correlations_df, elevated_bins_df
        ),
        "anomalous_batches": batches_df.filter("is_anomaly"),
        "first_spike_days": spikes.first_spike_days(analysis.spikes_at()),
        "top_outlier_devices": anomalies.top_outlier_devices(analysis.device_scores),
        "feature_correlations": correlations_df,
        "batch_comparison": analysis.batch_comparison,
        "key_findings": key_findings(analysis),
    }


def key_findings(analysis: Analysis) -> DataFrame:
    """Build the key findings, the final section of the report."""
    counts_df = analysis.prepare(
        "batch_test_counts", "condition_rates", "correlations"
    ).batch_test_counts
    return findings.key_findings(
        rates.worst_test(counts_df),
        analysis.condition_rates,
        rates.pooled_rate(counts_df),
        analysis.batch_scores,
        analysis.correlations,
    )


def table_of_contents(sections: Tables) -> DataFrame:
    """Return one row per section with ``section_no``, ``section`` and ``row_count``."""
    section_no = array_position(lit(list(sections)), col("table_name")).cast("int")
    return row_counts(sections).select(
        section_no.alias("section_no"), col("table_name").alias("section"), "row_count"
    )
