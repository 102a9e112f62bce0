"""Cohort exports: one per cohort, labelled, sorted, counted with zeros, replaced on rerun."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from builders import cause, cert, facilities, make_register
from conftest import folder
from pyspark.sql import functions as F

from mortstat import jobs
from mortstat.operators.cohorts import EXTENDED_COHORTS, HOSPITAL_CATALOG, WORKING_AGE_CATALOG
from mortstat.plans import reports
from mortstat.plans.reports import SEGMENTS, Period
from mortstat.schemas import COMMON_LABELS, EXTENDED_COLUMNS, EXTENDED_LABELS
from mortstat.sinks.export import COUNTS, export_batch, latest_version
from mortstat.sources.extract import read_landed

PERIOD_2000 = Period(dt.date(2000, 1, 1), dt.date(2000, 12, 31))
AS_OF = dt.datetime(2001, 8, 15, 12, 0)


def _read_in_part_order(path):
    """Header and rows of an export, reading its part files in name order."""
    local = path.removeprefix("file:")
    header, rows = None, []
    for part in sorted(glob.glob(f"{local}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        if lines:
            header = lines[0]
            rows.extend(lines[1:])
    return header, rows


def _register(spark):
    certs = [cert(1, facility_id=2), cert(2, facility_id=1), cert(3, facility_id=None), cert(4, facility_id=2, born_at=dt.datetime(1960, 1, 1))]
    causes = [cause(1, 1, "I21.0"), cause(2, 1, "I21.9"), cause(3, 1, "I21.1"), cause(4, 1, "J44.1")]
    details = [(i, "3") for i in range(1, 5)]
    # Facility names made up for the test: a Cyrillic Ё sorts before А in code-point order.
    return make_register(spark, certificates=certs, causes=causes, death_details=details, facilities=facilities("Абв", "Ёж"))


def test_hospital_export_round_trip(spark, scratch):
    reg = _register(spark)
    rows = reports.hospital_batch(reg, PERIOD_2000, AS_OF)
    listing = spark.createDataFrame([(c.name,) for c in HOSPITAL_CATALOG], "cohort string")
    path, counts = export_batch(spark, rows, scratch, ["cohort"], listing, EXTENDED_COHORTS)
    got = {r.cohort: r.rows for r in counts.collect()}
    assert len(got) == 15 and got["I21_stac_pd"] == 3 and got["J44,J47_stac_pd"] == 1 and got["K85-K86_stac_pd"] == 0

    header, lines = _read_in_part_order(f"{path}/cohort=I21_stac_pd")
    assert header == list(EXTENDED_LABELS)
    assert [line[0] or None for line in lines] == ["Ёж", "Абв", None]
    common = spark.read.option("header", True).csv(f"{path}/cohort=J44,J47_stac_pd")
    assert common.columns == list(COMMON_LABELS)
    assert latest_version(spark, scratch) == path


def test_report_by_issue_date_takes_the_callers_labels_and_alphabet(spark, scratch):
    issued = dt.datetime(2018, 1, 31, 23, 59)
    names = ["Ель", "Абв", "Ёлка", "Елка", "Жук", "едва"]  # made-up facilities
    certs = [cert(i, facility_id=i, issued_at=issued, died_at=dt.datetime(2017, 5, 1)) for i in range(1, 7)]
    certs += [
        cert(7, facility_id=None, issued_at=issued, died_at=None),
        cert(8, issued_at=dt.datetime(2018, 2, 1), died_at=dt.datetime(2018, 1, 31)),
        cert(9, issued_at=None, died_at=None),
    ]
    reg = make_register(
        spark, certificates=certs, causes=[cause(i, 1, "I21.0") for i in range(1, 10)], death_details=[(i, "3") for i in range(1, 10)],
        facilities=facilities(*names), registrations=[(1, 1007, "Поликлиника", dt.datetime(2000, 1, 1), None, 100961856)],
        addresses=[(1, 1007, 0, None, None, "ул. Мира", "ул. Мира")],
    )
    rows = reports.hospital_batch(reg, jobs.ISSUE_PERIOD, by=reports.BY_ISSUE)
    undated = rows.where("death_date is null").collect()
    assert rows.count() == 7 and len(undated) == 1
    assert (undated[0].registered_address, undated[0].clinic_name, undated[0].issue_date) == (None, None, "31.01.2018")

    listing = spark.createDataFrame([(c.name,) for c in HOSPITAL_CATALOG], "cohort string")
    path, counts = export_batch(spark, rows, scratch, ["cohort"], listing, EXTENDED_COHORTS, jobs.ISSUE_LABELS, "ru")
    header, lines = _read_in_part_order(f"{path}/cohort=I21_stac_pd")
    assert header == list(jobs.ISSUE_LABELS) and len(header) == 31
    assert [line[0] or None for line in lines] == ["Абв", "едва", "Елка", "Ёлка", "Ель", "Жук", None]
    assert sorted(r.rows for r in counts.collect()) == [0] * 14 + [7]
    path, _ = export_batch(spark, rows, scratch, ["cohort"], listing, EXTENDED_COHORTS, labels=None)
    assert _read_in_part_order(f"{path}/cohort=I21_stac_pd")[0] == EXTENDED_COLUMNS
    with pytest.raises(ValueError):
        export_batch(spark, rows, scratch, ["cohort"], listing, EXTENDED_COHORTS, labels=["Facility"])


def test_rerun_replaces_every_cohort_export(spark, scratch):
    reg = _register(spark)
    listing = spark.createDataFrame([(c.name,) for c in HOSPITAL_CATALOG], "cohort string")
    first, _ = export_batch(spark, reports.hospital_batch(reg, PERIOD_2000, AS_OF), scratch, ["cohort"], listing, EXTENDED_COHORTS)
    fewer = reg.replace("causes", reg.causes.where(F.col("cert_id") != 4))
    second, counts = export_batch(spark, reports.hospital_batch(fewer, PERIOD_2000, AS_OF), scratch, ["cohort"], listing, EXTENDED_COHORTS)
    assert latest_version(spark, scratch) == second != first
    assert {r.cohort: r.rows for r in counts.collect()}["J44,J47_stac_pd"] == 0


def test_working_age_export_has_a_part_per_sex(spark, scratch):
    reg = _register(spark)
    rows = reports.working_age_batch(reg, PERIOD_2000, AS_OF)
    listing = spark.createDataFrame([(c.name, s) for c in WORKING_AGE_CATALOG for s in SEGMENTS], "cohort string, segment string")
    path, counts = export_batch(spark, rows, scratch, ["cohort", "segment"], listing)
    got = {(r.cohort, r.segment): r.rows for r in counts.collect()}
    assert len(got) == 34 and got[("J44,J47_stac_pd", "men")] == 1 and got[("J44,J47_stac_pd", "women")] == 0
    back = spark.read.option("header", True).csv(f"{path}/cohort=J44,J47_stac_pd/segment=men")
    assert back.columns == list(COMMON_LABELS) and back.count() == 1


def test_report_job_exports_every_cohort_and_a_rerun_replaces_them(spark):
    root = jobs.register_dir(spark, "report_hospital_batch", folder("sf0.001"))
    versions = []
    for _ in range(2):
        rows = jobs.report_hospital_batch(spark, folder("sf0.001"))
        versions.append(latest_version(spark, root))
        counts = {r.cohort: r.rows for r in spark.read.parquet(f"{versions[-1]}/{COUNTS}").collect()}
        assert len(counts) == len(HOSPITAL_CATALOG) and sum(counts.values()) == rows.count() > 0
    assert versions[0] != versions[1]


def test_validation_extract_and_quarantine_replace_their_tables_by_name(spark):
    root = f"{jobs.register_dir(spark, 'quarantine', folder('sf0.001'))}/registrations_problems"
    jobs.validate_registrations(spark, folder("sf0.001"))
    before = latest_version(spark, root)
    problems = jobs.validate_registrations(spark, folder("sf0.001"))
    current = latest_version(spark, root)
    assert current != before
    jobs.validate_registrations(spark, folder("odd"))
    assert latest_version(spark, root) == current  # another register has tables of its own
    assert spark.read.parquet(current).exceptAll(problems).isEmpty() and spark.read.parquet(current).count() == problems.count()
    jobs.extract_source_tables(spark, folder("sf0.001"))
    landed = read_landed(spark, jobs.register_dir(spark, "landing", folder("sf0.001")), "causes")
    assert landed.count() == spark.read.parquet(f"{folder('sf0.001')}/causes.parquet").count()
