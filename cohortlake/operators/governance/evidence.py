"""Attribute validation reports, lineage events and pipeline runs to their studies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lower,
    split,
    transform,
)

from cohortlake.domains import Domain
from cohortlake.operators.governance.lineage import LineageGraph, source_locations
from cohortlake.operators.governance.rule_sets import get_built_in_rules
from cohortlake.operators.governance.run_events import dataset_field, parse_messages
from cohortlake.operators.governance.validation import build_validation_reports
from cohortlake.operators.relational.joins import union_domains, lookup_join, union_all
from cohortlake.sources.scratch import materialize


def file_reports_by_study(tables: Mapping[Domain, DataFrame]) -> DataFrame:
    """Build a validation report for each study and delivered file."""
    group_keys = ["studyid", "file_id"]
    return union_domains(
        tables,
        lambda domain, df: build_validation_reports(
            df, get_built_in_rules(domain), group_keys
        ),
    )


def contract_results_by_study(
    tables: Mapping[Domain, DataFrame], contract_results: DataFrame
) -> DataFrame:
    """Join each file's contract validation result to every study with rows in that file."""
    study_files = union_domains(
        tables, lambda _, df: df.select("studyid", "file_id")
    ).distinct()
    return study_files.join(contract_results, ["domain", "file_id"])


def lineage_events(
    tables: Mapping[Domain, DataFrame], notices: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the lineage events downstream of each study's source files, with their ``depth``."""
    sources = source_locations(tables.values(), "studyid", notices)
    downstream_events = LineageGraph(events, downstream=True).events_from(sources)
    study_events = downstream_events.selectExpr(
        "origin AS studyid", "event_id", "depth"
    )
    return lookup_join(
        study_events, events.dropDuplicates(["event_id"]), ["event_id"], "inner"
    )


def run_messages_by_study(
    tables: Mapping[Domain, DataFrame], messages: DataFrame
) -> DataFrame:
    """Return, per study, all valid messages from runs that read or wrote one of its datasets.

    A dataset belongs to a study if a path segment of its name matches the study ID, ignoring case.
    Messages from runs with no matching dataset have a null ``studyid``.
    """
    datasets = concat(*(coalesce(column, array()) for column in ("inputs", "outputs")))
    dataset_names = transform(datasets, lambda dataset: dataset_field(dataset, "name"))
    segments = split(lower(array_join(dataset_names, "/")), "/").alias("segments")
    message_columns = "message_id run_id job_name event_type event_time payload".split()
    events = materialize(
        parse_messages(messages)
        .filter(isnull("problem"))
        .select(*message_columns, segments)
        .distinct()
    )
    studies = union_all(df.select("studyid") for df in tables.values()).distinct()
    study_runs = (
        events.select("run_id", explode("segments").alias("segment"))
        .join(studies, col("segment") == lower("studyid"))
        .select("studyid", "run_id")
        .distinct()
    )
    return events.join(study_runs, "run_id", "left").select("studyid", *message_columns)
