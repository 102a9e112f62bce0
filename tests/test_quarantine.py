"""Quarantine tables: valid and quarantined cause lines together are exactly the input."""

from __future__ import annotations

from compare import rows_of_spark
from conftest import folder
from pyspark.sql import functions as F

from mortstat.functions.codes import ICD_PATTERN
from mortstat.functions.dates import parse_bound
from mortstat.functions.codes import icd_is_valid
from mortstat.operators import quality
from mortstat.sinks.export import latest_version
from mortstat.sources.tables import register


def test_cause_quarantine_tables_split_the_input(spark, scratch):
    causes = register(spark, folder("odd")).causes
    paths = quality.quarantine_cause_tables(spark, causes, scratch)
    good = spark.read.parquet(paths["causes_valid"])
    bad = spark.read.parquet(paths["causes_quarantined"])
    assert good.where(~F.coalesce(icd_is_valid(F.col("icd")), F.lit(False))).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
    cols = causes.columns
    assert rows_of_spark(good, cols) + rows_of_spark(bad, cols) == rows_of_spark(causes, cols)
    assert latest_version(spark, f"{scratch}/causes_valid") == paths["causes_valid"]


def test_rerun_adds_a_newer_complete_version(spark, scratch):
    causes = register(spark, folder("sf0.001")).causes
    first = quality.quarantine_cause_tables(spark, causes, scratch)
    second = quality.quarantine_cause_tables(spark, causes, scratch)
    assert first["causes_quarantined"] != second["causes_quarantined"]
    assert latest_version(spark, f"{scratch}/causes_quarantined") == second["causes_quarantined"]


def test_a_trailing_line_break_spoils_codes_and_typed_dates(spark):
    row = spark.range(1).select(F.lit("I21\n").rlike(ICD_PATTERN).alias("code"), parse_bound(F.lit("01.02.2023\n")).alias("day"), parse_bound(F.lit("01-02.2023")).alias("good")).first()
    assert row["code"] is False and row["day"] is None and str(row["good"]) == "2023-02-01"
