"""Properties of the report plans that must hold on any register.

* A batch is the union of its single-cohort reports (sharing work changes nothing).
* Working-age men and women are disjoint.
* Repeating cause lines changes no report.
* The address at death keeps one row per certificate.
"""

from __future__ import annotations

from collections import Counter

from compare import diff, rows_of_spark
from conftest import folder
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mortstat.operators.cohorts import HOSPITAL_CATALOG, WORKING_AGE_CATALOG
from mortstat.operators.temporal import asof_address
from mortstat.plans import reports
from mortstat.sources.tables import register


def test_batches_equal_the_union_of_single_cohort_reports(spark):
    reg = register(spark, folder("sf0.01"))
    for batch, catalog in ((reports.hospital_batch, HOSPITAL_CATALOG), (reports.working_age_batch, WORKING_AGE_CATALOG)):
        whole = batch(reg)
        cols = whole.columns
        union = Counter()
        for cohort in catalog:
            union += rows_of_spark(batch(reg, catalog=(cohort,)), cols)
        got = rows_of_spark(whole, cols)
        assert got == union, diff(got, union)


def test_working_age_men_and_women_are_disjoint(spark):
    rows = reports.corrected_batches(register(spark, folder("sf0.01"))).where(F.col("family") == "working_age")
    both = rows.groupBy("cohort", "cert_id").agg(F.count_distinct("segment").alias("n")).where(F.col("n") > 1)
    assert both.count() == 0
    assert rows.where(~F.col("segment").isin("men", "women") | F.col("segment").isNull()).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(modulus=st.integers(min_value=1, max_value=7), offset=st.integers(min_value=0, max_value=6))
def test_repeating_cause_lines_changes_no_report(spark, modulus, offset):
    reg = register(spark, folder("sf0.001"))
    extra = reg.causes.where((F.col("cert_id") + F.lit(offset)) % F.lit(modulus) == 0)
    doubled = reg.replace("causes", reg.causes.unionByName(extra))
    for batch in (reports.hospital_batch, reports.working_age_batch, reports.corrected_batches):
        want = rows_of_spark(batch(reg))
        got = rows_of_spark(batch(doubled))
        assert got == want, diff(got, want)


def test_address_at_death_keeps_one_row_per_certificate(spark):
    for scale in ("odd", "sf0.01"):
        reg = register(spark, folder(scale))
        out = asof_address(reg.certificates, reg.addresses)
        assert out.count() == reg.certificates.count()
        assert out.select("cert_id").distinct().count() == reg.certificates.select("cert_id").distinct().count()
