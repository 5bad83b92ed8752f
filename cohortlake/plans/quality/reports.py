"""Daily data quality metrics, summary reports and trends."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    date_add,
    lit,
    now,
    struct,
    when,
)

from cohortlake.functions.columns import all_of, alias_columns, build_struct
from cohortlake.functions.dates import date_key, utc_midnight
from cohortlake.functions.numbers import percent
from cohortlake.operators.governance import quality
from cohortlake.operators.governance.schema_changes import detect_schema_drift
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.scratch import materialize

DAILY_METRICS = "metadata/quality/daily_metrics"

_OVERALL_COLUMNS = """total_processed total_quarantined schema_changes breaking_changes overall_pass_rate
    quarantine_rate freshness_compliance quality_compliance health""".split()
_ALERT_COLUMNS = ("late_domains", "breaking_alert", "quarantine_alert")
_COMPARISON_COLUMNS = (
    """volume_change_pct quality_change_pct quarantine_change_pct volume_trend
    quality_trend""".split()
)


def quality_domain_daily(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Measure volume, pass rate, nulls, duplicates, freshness and schema drift per domain and day.

    Metrics from ``first_day`` to ``last_day``, inclusive, are upserted by arrival date.
    """
    inputs = Inputs(spark, data_dir)
    date_filters = []
    if first_day:
        date_filters.append(
            col("ingested_at") >= utc_midnight(lit(date.fromisoformat(first_day)))
        )
    if last_day:
        end_exclusive = date.fromisoformat(last_day) + timedelta(days=1)
        date_filters.append(col("ingested_at") < utc_midnight(lit(end_exclusive)))
    bronze_dfs = {
        domain: df.filter(all_of(date_filters))
        for domain, df in inputs.domains().items()
    }
    drift_df = detect_schema_drift(
        inputs.read("landing_files"), inputs.read("contract_versions")
    )
    metrics_df = materialize(quality.daily_metrics(bronze_dfs, drift_df))
    Lake(spark, lake_root).atomic(DAILY_METRICS, ["arrival_date"]).upsert(metrics_df)
    return metrics_df


def quality_report_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    report_type: str = "weekly",
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Write a daily or weekly quality report with metrics, compliance, health status and alerts.

    Metrics are recomputed for the date range. Each overlapping period is then reported from all
    stored daily metrics, so a single-day run updates its week and compares it with the previous one.
    """
    if report_type not in quality.PERIOD_DAYS:
        raise ValueError(
            f"Unknown report type {report_type!r}; expected daily or weekly"
        )
    lake = Lake(spark, lake_root)
    metrics_df = quality_domain_daily(
        spark, data_dir, lake.root, first_day=first_day, last_day=last_day
    )
    reports_df = _write_reports(lake, metrics_df, report_type, environment)
    period_start = col("period_start").alias(
        "week_start" if report_type == "weekly" else "report_date"
    )
    return reports_df.select(period_start, *_OVERALL_COLUMNS, *_ALERT_COLUMNS)


def quality_report_daily(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Write daily quality reports with metrics, health status, alerts and day-over-day changes.

    Reports in the date range are overwritten. Metrics are also computed for the day before
    ``first_day``, so the comparison does not depend on previously stored metrics.
    """
    lake = Lake(spark, lake_root)
    start_date = first_day and date.fromisoformat(first_day)
    previous_day = start_date and (start_date - timedelta(days=1)).isoformat()
    metrics_df = quality_domain_daily(
        spark, data_dir, lake.root, first_day=previous_day, last_day=last_day
    )
    in_range_df = (
        metrics_df.filter(col("arrival_date") >= start_date)
        if start_date
        else metrics_df
    )
    return _write_reports(lake, in_range_df, "daily", environment).select(
        *alias_columns(report_date="period_start", total_received="received"),
        *(*_OVERALL_COLUMNS, *_ALERT_COLUMNS, *_COMPARISON_COLUMNS),
    )


def quality_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in volume, pass rate and quarantined rows for each domain."""
    return quality.weekly_trends(Inputs(spark, data_dir).domains())


def _write_reports(
    lake: Lake, metrics_df: DataFrame, report_type: str, environment: str
) -> DataFrame:
    """Write reports for the periods that overlap ``metrics_df``, using all stored daily metrics."""
    reports_df = materialize(
        quality.build_period_reports(lake.atomic(DAILY_METRICS).read(), report_type)
        .join(
            metrics_df.select(quality.period_start(report_type)),
            "period_start",
            "left_semi",
        )
        .withColumnsRenamed(
            {"processed": "total_processed", "quarantined": "total_quarantined"}
        )
    )
    documents_df = _report_documents(reports_df, report_type, environment)
    lake.overwrite_partitions(
        f"metadata/quality/{report_type}", documents_df, "period_start", "json"
    )
    return reports_df


def _report_documents(
    reports_df: DataFrame, report_type: str, environment: str
) -> DataFrame:
    quarantine_pct = percent("total_quarantined", "received", 1)
    alerts = array(
        concat(lit("Freshness target missed by "), "late_domains"),
        when(col("breaking_alert"), "Files came with breaking schema changes"),
        when(
            col("quarantine_alert"),
            concat(quarantine_pct, lit("% of rows quarantined")),
        ),
    )
    period_end = date_add("period_start", quality.PERIOD_DAYS[report_type] - 1)
    document_cols = alias_columns(
        report_id=concat(
            lit(f"DQ-{environment}-{report_type}-"), date_key("period_start")
        ),
        generated_at=now(),
        environment=lit(environment),
        period=build_struct(
            type=lit(report_type), start="period_start", end=period_end
        ),
        overall=struct(*_OVERALL_COLUMNS),
        alerts=array_compact(alerts),
        comparison=struct(*_COMPARISON_COLUMNS),
    )
    return reports_df.select("period_start", *document_cols, "domain_metrics")
