"""Render a saved report as a plain-text summary for a terminal or message. The tables hold the full report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from yieldlens.plans.analysis import Tables

# Maps each section to the (sort column, ascending) pair that puts its most important rows first.
_SECTION_SORT_ORDER = {
    "category_summary": ("count", False),
    "temperature_correlation": ("failure_rate_pct", False),
    "anomalous_batches": ("failure_rate", False),
    "feature_correlations": ("correlation", False),
    "batch_comparison": ("failure_rate_pct", False),
}


def render_digest(sections: Tables, rows_per_section: int = 10) -> str:
    """Render a timestamp, each section's title and top rows (noting any truncation), and all key findings."""
    parts = [f"Report of {datetime.now().astimezone():%Y-%m-%d %H:%M:%S %Z}"]
    for name, df in sections.items():
        body = (
            _format_findings(df)
            if name == "key_findings"
            else _format_top_rows(name, df, rows_per_section)
        )
        parts.append(f"{name.replace('_', ' ').upper()}\n{body}")
    return "\n\n".join(parts)


def _format_top_rows(name: str, df: DataFrame, max_rows: int) -> str:
    sort_col, ascending = _SECTION_SORT_ORDER.get(name, (df.columns[0], True))
    sorted_df = df.orderBy(
        asc(sort_col) if ascending else desc(sort_col), df.columns[0]
    )
    top_rows = sorted_df.limit(max_rows + 1).toPandas()
    body = top_rows[:max_rows].to_string(index=False) if len(top_rows) else "none"
    return (
        f"{body}\n... continued in the table {name}"
        if len(top_rows) > max_rows
        else body
    )


def _format_findings(findings_df: DataFrame) -> str:
    lines = []
    for finding in findings_df.orderBy("finding_no").collect():
        lines.append(f"{finding.finding_no}. {finding.message}")
        if finding.triggered and finding.subjects not in finding.message:
            lines.append(f"   {finding.subjects}")
    return "\n".join(lines)
