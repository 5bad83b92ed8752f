"""Tests for physical plan properties that determine report scalability."""

import re

import pytest

from cohortlake.plans import analytics, validation
from tests.support import get_executed_plan, settings


@pytest.mark.parametrize("name", analytics.__all__)
def test_report_avoids_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, study_data, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            getattr(analytics, name)(spark, study_data)
            ._jdf.queryExecution()
            .executedPlan()
        )
    plan_text = plan.toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_text
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan_text
    )


def test_bronze_report_uses_column_pruning_and_predicate_pushdown(spark, study_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(analytics.blood_pressure_efficacy(spark, study_data))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {frozenset(re.findall(r"(\w+):", schema)) for schema in schemas} == {
        frozenset(["usubjid", "vstestcd", "vsstresn", "visit"]),
        frozenset(["row_id", "ingested_at", "usubjid", "age", "sex", "arm"]),
    }
    assert re.search(
        r"PushedFilters: .*In\(vstestcd, \[DIABP,SYSBP\]\).*In\(visit", plan
    )


@pytest.mark.parametrize(
    ("name", "tables"), [("demographics_table", 1), ("site_performance", 2)]
)
def test_report_with_totals_scans_each_table_once(spark, study_data, name, tables):
    assert (
        get_executed_plan(getattr(analytics, name)(spark, study_data)).count("FileScan")
        == tables
    )


def test_domain_validation_rules_share_one_scan(spark, study_data):
    assert (
        get_executed_plan(validation.validate_lab_results(spark, study_data)).count(
            "FileScan"
        )
        == 1
    )


def test_duplicate_key_check_uses_broadcast_semi_join_without_sort(spark, odd_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(validation.primary_key_violations(spark, odd_data))
    assert (
        re.search(r"BroadcastHashJoin .*xxhash64.*LeftSemi", plan)
        and "Sort" not in plan
    )
