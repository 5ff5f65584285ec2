"""Build the datasets for the ten dashboard charts in a long format that any plotting tool can read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yieldlens.operators import distributions, errors, findings, rates
from yieldlens.plans.analysis import SUMMARIES, Analysis, Tables


def build_chart_datasets(analysis: Analysis) -> Tables:
    """Return one table per chart, with one row per data point: ``chart``, ``series``, ``label`` and ``value``."""
    analysis.prepare(*SUMMARIES)
    matrix_df = rates.failure_matrix(analysis.batch_test_counts)
    bin_rates = {
        f: analysis.condition_rates.filter(col("feature") == f)
        for f in ("temperature", "voltage")
    }
    batches_df = findings.rate_vs_group_mean(analysis.patterns, ["batch_id"])
    boxplot_df = distributions.rate_distribution(analysis.log)
    trend_df = analysis.daily_trend
    spikes_df = analysis.spikes_at(7)
    charts = {
        "failure_heatmap": matrix_df.selectExpr(
            "test_name series", "batch_id label", "failure_pct value"
        ),
        "error_frequency": _to_chart_points(
            errors.top_errors(analysis.error_summary), "label", "count"
        ),
        "category_shares": _to_chart_points(
            analysis.category_summary, "failure_category", "share_pct"
        ),
        "rate_by_temperature": _to_chart_points(
            bin_rates["temperature"], "bin_label", "failure_rate_pct"
        ),
        "rate_by_voltage": _to_chart_points(
            bin_rates["voltage"], "bin_label", "failure_rate_pct"
        ),
        "rate_by_batch": _to_chart_points(
            batches_df, "label", "failure_rate_pct", "group_mean_pct"
        ),
        "daily_trend": _to_chart_points(
            trend_df, "date", "failure_rate_pct", "rolling_7d_pct", "rolling_14d_pct"
        ),
        "spike_timeline": _to_chart_points(
            spikes_df, "date", "daily_failures", "moving_avg", "upper_bound"
        ),
        "correlations": _to_chart_points(
            analysis.correlations, "feature", "correlation"
        ),
        "device_rate_boxes": _to_chart_points(
            boxplot_df, "test_name", "q1", "median", "q3", "whisker_lo", "whisker_hi"
        ),
    }
    return {
        name: points_df.select(lit(chart_number).alias("chart"), "*")
        for chart_number, (name, points_df) in enumerate(charts.items(), 1)
    }


def _to_chart_points(df: DataFrame, label_col: str, *series_cols: str) -> DataFrame:
    typed_df = df.select(
        col(label_col).cast("string").alias("label"),
        *[col(c).cast("double") for c in series_cols]
    )
    return typed_df.unpivot("label", list(series_cols), "series", "value").select(
        "series", "label", "value"
    )
