"""Reports on adverse events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, exp, now

from cohortlake.domains import AE, CM
from cohortlake.operators.analysis import dose_models, safety
from cohortlake.plans.gold.tables import StarSchema
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

RISK_MODEL = "models/serious_event_risk"


def adverse_events_by_arm(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    min_events: int = 3
) -> DataFrame:
    """Compare event counts, subject incidence and duration across arms, by term and severity."""
    star = StarSchema(spark, data_dir, lake_root)
    return safety.incidence_by_arm(star.events(), star.subjects(), min_events)


def adverse_event_counts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return exact event and subject counts by arm, term and severity, most frequent first."""
    star = StarSchema(spark, data_dir, lake_root)
    counts = safety.event_counts(star.events(), star.subjects()).drop(
        "avg_duration_days"
    )
    return counts.orderBy(desc("event_count"), *safety.EVENT_GROUP_COLUMNS)


def adverse_event_subjects_approx(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return exact event counts and fast approximate subject counts by arm, term and severity."""
    star = StarSchema(spark, data_dir, lake_root)
    return safety.estimated_event_counts(star.events(), star.subjects())


def serious_event_listing(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """List every serious adverse event with its subject's site and arm, newest first."""
    star = StarSchema(spark, data_dir, lake_root)
    return safety.serious_events(star.events(), star.subjects())


def serious_events_by_body_system(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cross-tabulate serious adverse events by body system and treatment arm."""
    star = StarSchema(spark, data_dir, lake_root)
    return safety.serious_by_body_system(star.events(), star.subjects())


def adverse_event_signals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Detect safety signals by testing whether each term's incidence differs between arms."""
    star = StarSchema(spark, data_dir, lake_root)
    return safety.detect_safety_signals(star.events(), star.subjects())


def adverse_event_derivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's gapless sequence number, study days and seriousness; flag mismatches."""
    events = Inputs(spark, data_dir).read(AE.table)
    return safety.derive_event_variables(events, StarSchema(spark, data_dir).subjects())


def adverse_event_medications(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join each adverse event to any concomitant medications taken during the event."""
    medications = Inputs(spark, data_dir, lake_root).read(CM.table)
    return safety.join_concurrent_medications(
        StarSchema(spark, data_dir, lake_root).events(), medications
    )


def adverse_event_dose_model(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Fit a serious-event risk model on dose, age and sex, and score every randomised subject.

    The model is always fitted on bronze; its coefficients are saved under ``lake_root``.
    """
    star = StarSchema.of_bronze(spark, data_dir, lake_root)
    observations = materialize(
        dose_models.build_risk_observations(star.events(), star.subjects())
    )
    fit = dose_models.fit_serious_event_risk(observations)
    model = (
        literal_table(
            spark, [vars(fit)], "coefficients map<string, double>, converged boolean"
        )
        .withColumn("odds_ratio_per_dose_step", exp("coefficients.dose"))
        .withColumn("fitted_at", now())
    )
    Lake(spark, lake_root).overwrite(RISK_MODEL, model, "json")
    risk = dose_models.predicted_risk(fit.coefficients).alias("risk")
    return observations.select("usubjid", "treatment_arm", "had_serious_event", risk)
