"""How much report results move: catalog corrections and late certificates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortstat.operators.cohorts import HOSPITAL_CATALOG, STANDARD_CATALOG, catalog_frame, classify, corrected_catalog
from mortstat.plans.reports import MODE_HOSPITAL, STANDARD_AS_OF, STANDARD_PERIOD, Period, line_list_rows, period_certificates, period_scope
from mortstat.sources.tables import Register


def catalog_slip_impact(reg: Register, period: Period = STANDARD_PERIOD, catalog=STANDARD_CATALOG) -> DataFrame:
    """Members per cohort under the catalog as written and as corrected, and the difference."""
    ids = period_scope(reg.certificates, period, STANDARD_AS_OF).select("cert_id")
    causes = reg.causes.join(ids, "cert_id", "left_semi")
    ref = classify(causes, catalog).select("family", "cohort", "cert_id", F.lit(True).alias("in_ref"))
    cor = classify(causes, corrected_catalog(catalog)).select("family", "cohort", "cert_id", F.lit(True).alias("in_cor"))
    both = ref.join(cor, ["family", "cohort", "cert_id"], "full")
    counts = both.groupBy("family", "cohort").agg(
        F.count("in_ref").alias("reference"),
        F.count("in_cor").alias("corrected"),
        F.count(F.when(F.col("in_cor").isNull(), 1)).alias("only_reference"),
        F.count(F.when(F.col("in_ref").isNull(), 1)).alias("only_corrected"),
    )
    return catalog_frame(reg.spark, catalog).select("family", "cohort").join(counts, ["family", "cohort"], "left").select(
        "family", "cohort", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reference", "corrected", "only_reference", "only_corrected")]
    )


FIRST_RUN_AT = dt.datetime(2024, 1, 10, 0, 0)


def cohort_restatement(reg: Register, period: Period = STANDARD_PERIOD, first_run_at=FIRST_RUN_AT, as_of=STANDARD_AS_OF) -> DataFrame:
    """Rows of the hospital report at its first run against rows now, per cohort.

    Both runs are one plan: the first run's scope keeps only certificates
    issued before it (run_id 1, as_of = first run), the current one all
    certificates (run_id 2).
    """
    then_certs = reg.certificates.where(F.col("issued_at") < F.lit(str(first_run_at)).cast("timestamp_ntz"))
    scope = period_scope(then_certs, period, first_run_at).withColumn("run_id", F.lit(1).cast("bigint")).unionByName(
        period_scope(reg.certificates, period, as_of).withColumn("run_id", F.lit(2).cast("bigint"))
    )
    rows = line_list_rows(reg, HOSPITAL_CATALOG, {"hospital": MODE_HOSPITAL}, scope, certificates=period_certificates(reg.certificates, period))
    counts = rows.groupBy("cohort").agg(
        F.count(F.when(F.col("run_id") == 1, 1)).alias("rows_then"), F.count(F.when(F.col("run_id") == 2, 1)).alias("rows_now")
    )
    listing = reg.spark.createDataFrame([(c.name,) for c in HOSPITAL_CATALOG], "cohort string")
    return listing.join(counts, "cohort", "left").select(
        "cohort",
        F.coalesce("rows_then", F.lit(0)).cast("bigint").alias("rows_then"),
        F.coalesce("rows_now", F.lit(0)).cast("bigint").alias("rows_now"),
    ).withColumn("added", F.col("rows_now") - F.col("rows_then"))
