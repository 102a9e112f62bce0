"""Physical plans of the main jobs: no Python in the row path, no all-pairs joins, filters pushed down."""

from __future__ import annotations

import pytest
from conftest import folder

from mortstat import jobs
from mortstat.plans import reports
from mortstat.sources.tables import register

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

JOBS = [
    "classify_cohorts",
    "pivot_causes",
    "asof_address",
    "clinic_at_death",
    "death_facility",
    "registration_overlaps",
    "cohort_overlap_matrix",
    "cohort_deaths_monthly",
    "validate_certificates",
]


# These jobs return rows that are already exported, so their plans are looked at before.
REPORTS = {
    "hospital": reports.hospital_batch,
    "working_age": reports.working_age_batch,
    "corrected": reports.corrected_batches,
    "custom": lambda reg: reports.custom_catalog_report(reg, jobs.CUSTOM_CATALOG),
}


def _result(spark, name):
    data = folder("sf0.01")
    return REPORTS[name](register(spark, data)) if name in REPORTS else getattr(jobs, name)(spark, data)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [*REPORTS, *JOBS])
def test_no_python_rows_or_all_pairs_joins(spark, name):
    plan = _plan(_result(spark, name))
    assert not [op for op in FORBIDDEN if op in plan], plan


def _scans(df, table: str) -> list[str]:
    """Formatted details (pushed filters, read schema) of every scan of ``table``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b and "PushedFilters" in b]


@pytest.mark.parametrize("name", ["hospital", "working_age", "corrected"])
def test_period_reaches_the_certificate_scan(spark, name):
    scans = _scans(_result(spark, name), "certificates")
    assert scans
    assert any("GreaterThanOrEqual(died_at,2023-01-01T00:00)" in s and "LessThan(died_at,2024-01-01T00:00)" in s for s in scans), scans


def test_registration_scan_reads_only_needed_columns(spark):
    scans = _scans(jobs.clinic_at_death(spark, folder("sf0.01")), "registrations")
    assert scans
    for s in scans:
        schema = next(line for line in s.splitlines() if line.startswith("ReadSchema"))
        assert "reg_id" not in schema, s
    assert any("In(purpose_id" in s for s in scans), scans
