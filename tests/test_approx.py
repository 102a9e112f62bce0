"""Approximate aggregates against exact ones computed in the same plan shape.

Distinct persons must be within 5% of the exact count; each approximate
quantile must be a value of its group whose rank in the sorted values lies
within 1% of the group size of the exact rank ceil(q * n).
"""

from __future__ import annotations

import math

import pytest
from conftest import folder
from pyspark.sql import functions as F

from mortstat import jobs
from mortstat.functions.dates import full_years
from mortstat.operators.cohorts import cohort_members
from mortstat.sources.tables import register

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_persons_within_five_percent(spark, scale):
    reg = register(spark, folder(scale))
    deaths = reg.certificates.where((F.col("kind") == 2) & F.col("died_at").isNotNull())
    exact = (
        cohort_members(deaths, reg.causes)
        .join(deaths.select("cert_id", "person_id", "died_at"), "cert_id")
        .groupBy("cohort", F.year("died_at").alias("year"))
        .agg(F.count_distinct("person_id").alias("exact"))
    )
    got = jobs.approx_distinct_persons_by_cohort(spark, folder(scale))
    rows = exact.join(got, ["cohort", "year"], "full").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.estimated_persons is not None, r
        assert abs(r.estimated_persons - r.exact) <= 0.05 * r.exact, r


def _check_ranks(values, groups, approx, keys, quantiles):
    """values: (keys..., v); approx: (keys..., n, q-columns). Every quantile within 1% rank."""
    joined = values.join(approx, keys)
    checks = []
    for col, q in quantiles.items():
        checks += [
            F.sum(F.when(F.col("v") < F.col(col), 1).otherwise(0)).alias(f"{col}_below"),
            F.sum(F.when(F.col("v") <= F.col(col), 1).otherwise(0)).alias(f"{col}_upto"),
        ]
    stats = joined.groupBy(*keys, groups).agg(*checks).collect()
    assert stats
    for r in stats:
        n = r[groups]
        for col, q in quantiles.items():
            target = math.ceil(q * n)
            lo, hi = r[f"{col}_below"] + 1, r[f"{col}_upto"]
            assert hi >= lo, (r, col)
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n, (r, col)


@pytest.mark.parametrize("scale", SCALES)
def test_age_quartiles_within_one_percent_rank(spark, scale):
    reg = register(spark, folder(scale))
    certs = reg.certificates.where(F.col("kind") == 2)
    ages = certs.select("cert_id", "sex", full_years(F.col("died_at"), F.col("born_at")).alias("v")).where(
        F.col("v").isNotNull() & F.col("sex").isin(0, 1)
    )
    values = cohort_members(certs, reg.causes).join(ages, "cert_id").select("cohort", "sex", "v")
    approx = jobs.approx_age_quantiles_by_cohort(spark, folder(scale))
    exact_n = values.groupBy("cohort", "sex").count().withColumnRenamed("count", "n")
    assert exact_n.join(approx, ["cohort", "sex"]).where(F.col("n") != F.col("deaths")).count() == 0
    assert exact_n.count() == approx.count()
    _check_ranks(values, "deaths", approx, ["cohort", "sex"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})


@pytest.mark.parametrize("scale", SCALES)
def test_issue_lag_quantiles_within_one_percent_rank(spark, scale):
    reg = register(spark, folder(scale))
    deaths = reg.certificates.where((F.col("kind") == 2) & F.col("died_at").isNotNull())
    lags = deaths.select(
        F.coalesce(F.col("facility_id"), F.lit(-(2**62))).alias("fac"),
        F.year("died_at").alias("year"),
        F.datediff(F.to_date("issued_at"), F.to_date("died_at")).alias("v"),
    )
    approx = jobs.approx_issue_lag_by_facility(spark, folder(scale)).withColumn(
        "fac", F.coalesce(F.col("facility_id"), F.lit(-(2**62)))
    )
    counts = lags.groupBy("fac", "year").count()
    assert counts.join(approx, ["fac", "year"]).where(F.col("count") != F.col("certificates")).count() == 0
    assert counts.count() == approx.count()
    known = lags.where(F.col("v").isNotNull())
    sizes = known.groupBy("fac", "year").agg(F.count(F.lit(1)).alias("n"))
    approx_known = approx.join(sizes, ["fac", "year"]).drop("certificates")
    _check_ranks(known, "n", approx_known, ["fac", "year"], {"median_lag": 0.5, "p90_lag": 0.9})
