"""Data quality metrics per domain and day, and the reports and trends derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from cohortlake.domains import CORE_DOMAINS, INGESTION_METADATA_COLUMNS, Domain
from cohortlake.functions.columns import (
    ColumnOrName,
    first_matching_label,
    count_true,
    alias_columns,
    recode,
)
from cohortlake.functions.dates import utc_date, utc_minute_of_day, week_start
from cohortlake.functions.numbers import percent, ratio
from cohortlake.operators.governance.integrity import sequence_number
from cohortlake.operators.governance.schema_changes import drift_counts
from cohortlake.operators.governance.validation import apply_built_in_rules
from cohortlake.operators.relational.cells import cell_value
from cohortlake.operators.relational.joins import union_domains
from cohortlake.sources.scratch import materialize

# SLOs: data is due at 08:00 UTC, with an allowed delay in minutes per domain.
DUE_MINUTE = 8 * 60
FRESHNESS_MINUTES = {"DM": 240, "AE": 120, "VS": 60, "LB": 60}
PASS_RATE_TARGET = 0.98
FRESHNESS_TARGET = 0.95
QUARANTINE_ALERT_SHARE = 0.05
# Minimum pass rate and freshness compliance for each health level, from best to worst.
HEALTH_LEVELS = {
    "HEALTHY": (PASS_RATE_TARGET, FRESHNESS_TARGET),
    "WARNING": (0.95, 0.90),
    "CRITICAL": (0.0, 0.0),
}
# Maximum absolute percentage change that is still considered stable.
STABLE_VOLUME_PERCENT = 5.0
STABLE_QUALITY_PERCENT = 0.5

PERIOD_DAYS = {"daily": 1, "weekly": 7}

_RATE_DECIMALS = 4
_DAY = ["domain", "arrival_date"]


def latency_minutes(arrival_time: ColumnOrName) -> Column:
    """Return the delay in whole minutes after the daily due time, or 0 for an early arrival."""
    return greatest(utc_minute_of_day(arrival_time) - DUE_MINUTE, lit(0))


def daily_freshness(tables: Mapping[Domain, DataFrame]) -> DataFrame:
    """Compute freshness SLO metrics per domain and day from bronze tables or streams."""
    arrivals = union_domains(tables, lambda _, df: df.select("ingested_at"))
    slo_minutes = recode("domain", FRESHNESS_MINUTES)
    late_rows = count_if(latency_minutes("ingested_at") > slo_minutes)
    return arrivals.groupBy(
        "domain", utc_date("ingested_at").alias("arrival_date")
    ).agg(
        *alias_columns(
            slo_minutes=slo_minutes,
            row_count=count("*"),
            late_rows=late_rows,
            last_arrival=F.max("ingested_at"),
            latency_minutes=latency_minutes(F.max("ingested_at")),
            slo_met=late_rows == 0,
        )
    )


def daily_metrics(tables: Mapping[Domain, DataFrame], drift_df: DataFrame) -> DataFrame:
    """Compute volume, quality, freshness and schema drift metrics per domain and arrival date."""
    arrival_date = utc_date("ingested_at").alias("arrival_date")

    def compute_row_metrics(domain: Domain, df: DataFrame) -> DataFrame:
        source_fields = [
            field for field in df.schema if field.name not in INGESTION_METADATA_COLUMNS
        ]
        return apply_built_in_rules(domain, df).select(
            arrival_date,
            "ingested_at",
            "is_rejected",
            struct("usubjid", sequence_number(domain)).alias("natural_key"),
            lit(len(source_fields)).alias("cells"),
            count_true(cell_value(field).isNull() for field in source_fields).alias(
                "null_cells"
            ),
        )

    received = count("*")
    quarantined = count_if("is_rejected")
    latency = latency_minutes(F.max("ingested_at"))
    metrics = alias_columns(
        records_received=received,
        records_quarantined=quarantined,
        records_processed=received - quarantined,
        quarantine_rate=ratio(quarantined, received, _RATE_DECIMALS),
        validation_pass_rate=ratio(received - quarantined, received, _RATE_DECIMALS),
        null_rate=ratio(F.sum("null_cells"), F.sum("cells"), _RATE_DECIMALS),
        duplicate_rate=ratio(
            received - count_distinct("natural_key"), received, _RATE_DECIMALS
        ),
        latency_minutes=latency,
        freshness_slo_met=latency <= recode("domain", FRESHNESS_MINUTES),
    )
    files = union_domains(
        tables, lambda _, df: df.select(arrival_date, "file_id")
    ).distinct()
    change_counts = files.join(drift_df, "file_id").groupBy(*_DAY).agg(*drift_counts())
    daily_df = union_domains(tables, compute_row_metrics).groupBy(*_DAY).agg(*metrics)
    return daily_df.join(change_counts, _DAY, "left").fillna(
        0, ["schema_changes", "breaking_changes"]
    )


def period_start(report_type: str) -> Column:
    """Return the start date of the daily or weekly period that contains ``arrival_date``."""
    start = (
        week_start("arrival_date") if report_type == "weekly" else col("arrival_date")
    )
    return start.alias("period_start")


def build_period_reports(daily_df: DataFrame, report_type: str) -> DataFrame:
    """Report totals, compliance, health, alerts, trends and nested daily metrics per day or week."""
    # Scale the daily rates to integers before weighting so that their mean stays exact.
    scale = 10**_RATE_DECIMALS
    scaled_rate = F.round(col("validation_pass_rate") * scale).cast("long")
    slo_missed = ~col("freshness_slo_met")
    late_domains = (
        F.max(when(slo_missed & (col("domain") == d.code), d.code))
        for d in CORE_DOMAINS
    )
    received = F.sum("records_received")
    agg_exprs = alias_columns(
        received=received,
        quarantined=F.sum("records_quarantined"),
        processed=F.sum("records_processed"),
        schema_changes=F.sum("schema_changes"),
        breaking_changes=F.sum("breaking_changes"),
        overall_pass_rate=ratio(
            F.sum(scaled_rate * col("records_received")),
            received * scale,
            _RATE_DECIMALS,
        ),
        freshness_compliance=ratio(count_if(~slo_missed), count("*")),
        quality_compliance=ratio(
            count_if(col("validation_pass_rate") >= PASS_RATE_TARGET), count("*")
        ),
        late_domains=concat_ws(", ", *late_domains),
        domain_metrics=sort_array(collect_list(struct(*daily_df.columns))),
    )
    periods_df = daily_df.groupBy(period_start(report_type)).agg(*agg_exprs)
    return with_trends(periods_df.withColumns(_health_and_alert_columns()), report_type)


def weekly_trends(tables: Mapping[Domain, DataFrame]) -> DataFrame:
    """Count received and quarantined rows per domain and week, with week-over-week changes."""
    week = week_start(utc_date("ingested_at")).alias("period_start")
    validated_df = union_domains(
        tables, lambda d, df: apply_built_in_rules(d, df).select(week, "is_rejected")
    )
    weekly_df = validated_df.groupBy("domain", "period_start").agg(
        *alias_columns(received=count("*"), quarantined=count_if("is_rejected"))
    )
    trends_df = with_trends(materialize(weekly_df), "weekly", ["domain"])
    return trends_df.withColumnRenamed("period_start", "week_start")


def with_trends(
    periods_df: DataFrame, report_type: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add trend columns comparing ``received`` and ``quarantined`` with the preceding period."""
    next_period_start = date_add("period_start", PERIOD_DAYS[report_type]).alias(
        "period_start"
    )
    prev_df = periods_df.select(
        *group_cols,
        next_period_start,
        struct("received", "quarantined").alias("_before")
    )
    received = col("received").cast("double")
    quarantined = col("quarantined")
    prev_received = col("_before.received")
    prev_quarantined = col("_before.quarantined")
    # Cross-multiply the pass rates so that their relative change needs only one division.
    scaled_passed = (received - quarantined) * prev_received
    prev_scaled_passed = (prev_received - prev_quarantined) * received
    volume_change = percent(received - prev_received, prev_received, 1)
    quality_change = percent(scaled_passed - prev_scaled_passed, prev_scaled_passed, 2)
    trends = {
        "volume_change_pct": volume_change,
        "quality_change_pct": quality_change,
        "quarantine_change_pct": percent(
            quarantined - prev_quarantined, prev_quarantined, 1
        ),
        "volume_trend": _trend(
            volume_change, STABLE_VOLUME_PERCENT, "increasing", "decreasing"
        ),
        "quality_trend": _trend(
            quality_change, STABLE_QUALITY_PERCENT, "improving", "degrading"
        ),
    }
    return (
        periods_df.join(prev_df, [*group_cols, "period_start"], "left")
        .withColumns(trends)
        .drop("_before")
    )


def _health_and_alert_columns() -> dict[str, Column]:
    """Build period health and alerts. Unlike in daily metrics, quarantine rate is per processed row."""
    pass_rate = col("overall_pass_rate")
    freshness = col("freshness_compliance")
    levels = {
        level: (pass_rate >= min_pass_rate) & (freshness >= min_freshness)
        for level, (min_pass_rate, min_freshness) in HEALTH_LEVELS.items()
    }
    return {
        "quarantine_rate": ratio(
            "quarantined", greatest("processed", lit(1)), _RATE_DECIMALS
        ),
        "health": first_matching_label(levels),
        "late_domains": when(freshness < FRESHNESS_TARGET, col("late_domains")),
        "breaking_alert": col("breaking_changes") > 0,
        "quarantine_alert": ratio("quarantined", "received") > QUARANTINE_ALERT_SHARE,
    }


def _trend(change: Column, tolerance: float, up_label: str, down_label: str) -> Column:
    return first_matching_label(
        {
            "stable": F.abs(change) <= tolerance,
            up_label: change > 0,
            down_label: change < 0,
        }
    )
