"""Hand-made cases of the reporting rules, each on a register of a few rows."""

from __future__ import annotations

import datetime as dt

from builders import DEATH, cause, cert, facilities, make_register
from pyspark.sql import functions as F

from mortstat.operators.cohorts import HOSPITAL_CATALOG, STANDARD_CATALOG, WORKING_AGE_CATALOG, classify, corrected_catalog
from mortstat.operators.temporal import asof_address, clinic_at_death
from mortstat.plans import reports
from mortstat.plans.reports import Period

PERIOD_2000 = Period(dt.date(2000, 1, 1), dt.date(2000, 12, 31))
AS_OF = dt.datetime(2001, 8, 15, 12, 0)


def members(spark, rows, catalog=STANDARD_CATALOG, cohort=None):
    causes = spark.createDataFrame(rows, "cert_id bigint, slot int, disease string, period string, icd string")
    out = classify(causes, catalog)
    if cohort:
        out = out.where(F.col("cohort") == cohort)
    return {(r.cohort, r.cert_id): r.only_outer for r in out.collect()}


def test_period_keeps_whole_days_both_ends(spark):
    reg = make_register(spark, certificates=[
        cert(1, died_at=dt.datetime(1999, 12, 31, 23, 59)),
        cert(2, died_at=dt.datetime(2000, 12, 31, 23, 59)),
        cert(3, died_at=dt.datetime(2001, 1, 1, 0, 0)),
    ])
    ids = {r.cert_id for r in reports.period_scope(reg.certificates, PERIOD_2000, AS_OF).collect()}
    assert ids == {2}


def test_exact_code_term(spark):
    got = members(spark, [cause(1, 1, "I20"), cause(2, 1, "I20.0"), cause(3, 1, "I20.8")], HOSPITAL_CATALOG, "I20_stac_pd")
    assert set(got) == {("I20_stac_pd", 2)}


def test_chain_slots_only(spark):
    assert members(spark, [cause(1, 4, "I21.4")], HOSPITAL_CATALOG, "I21_stac_pd") == {}


def test_range_with_literal_percent_misses_bare_first_code(spark):
    codes = ["I60", "I60.0", "I61", "I66.9", "I67", "I67.0", None]
    got = members(spark, [cause(i, 1, c) for i, c in enumerate(codes, 1)], HOSPITAL_CATALOG, "I60-I66_stac_pd")
    assert {k[1] for k in got} == {2, 3, 4}
    fixed = members(spark, [cause(i, 1, c) for i, c in enumerate(codes, 1)], corrected_catalog(HOSPITAL_CATALOG), "I60-I66_stac_pd")
    assert {k[1] for k in fixed} == {1, 2, 3, 4}


def test_outer_row_terms(spark):
    rows = [
        cause(1, 1, "I63.5"), cause(1, 2, "R99"),
        cause(2, 1, "R99"), cause(2, 5, "I65.2"),
        cause(3, 5, "I65.2"),
    ]
    got = members(spark, rows, HOSPITAL_CATALOG, "I63,I65,I66_stac_pd")
    assert got == {("I63,I65,I66_stac_pd", 1): False, ("I63,I65,I66_stac_pd", 2): True}
    fixed = members(spark, rows, corrected_catalog(HOSPITAL_CATALOG), "I63,I65,I66_stac_pd")
    assert set(fixed) == {("I63,I65,I66_stac_pd", 1)}


def _hospital_register(spark, certs, causes, **extra):
    details = [(c[0], "3") for c in certs]
    return make_register(spark, certificates=certs, causes=causes, death_details=extra.pop("death_details", details),
                         facilities=extra.pop("facilities", facilities("ГБУЗ Больница")), **extra)


def test_outer_only_members_show_only_matching_lines(spark):
    reg = _hospital_register(spark, [cert(1), cert(2)], [
        cause(1, 1, "I63.5"), cause(1, 2, "R99"),
        cause(2, 1, "R99"), cause(2, 5, "I65.2"),
    ])
    rows = reports.hospital_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I63,I65,I66_stac_pd").collect()
    by_number = {r.cert_number: r for r in rows}
    assert by_number["45 000001"].icd_1 == "I63.5" and by_number["45 000001"].icd_2 == "R99"
    assert by_number["45 000002"].icd_1 is None and by_number["45 000002"].icd_5 == "I65.2"


def test_attachment_rule_with_grace_and_as_of(spark):
    regs = [
        (1, 1001, "A", dt.datetime(1990, 1, 1), dt.datetime(2000, 6, 9), 100961856),
        (2, 1002, "A", dt.datetime(1990, 1, 1), dt.datetime(2000, 6, 10), 100961856),
        (3, 1003, "A", dt.datetime(1990, 1, 1), None, 100961856),
        (4, 1004, "A", dt.datetime(1990, 1, 1), dt.datetime(2030, 1, 1), 100961856),
        (5, 1005, "A", dt.datetime(2000, 6, 15, 9, 0), None, 100961856),
        (6, 1006, "A", dt.datetime(2000, 6, 15, 10, 0), None, 100961856),
        (7, 1007, "A", dt.datetime(1990, 1, 1), None, 1),
    ]
    reg = make_register(spark, certificates=[cert(i) for i in range(1, 8)], registrations=regs)
    got = {r.cert_id: r.n_registrations for r in clinic_at_death(reg.certificates, reg.registrations, AS_OF).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1, 6: 0, 7: 0}


def test_clinics_and_hospitals_multiply_rows(spark):
    certs = [cert(1)]
    regs = [(i, 1001, name, dt.datetime(1990, 1, 1), None, 100961856) for i, name in ((1, "A"), (2, "A"), (3, "B"))]
    cards = [(10, 1001, dt.datetime(1999, 1, 1))]
    stays = [(20, 10, 1, dt.datetime(2000, 6, 1), DEATH, 92094160), (21, 10, 2, dt.datetime(2000, 6, 1), DEATH, 92094160)]
    reg = _hospital_register(spark, certs, [cause(1, 1, "I21.0")], registrations=regs, patient_cards=cards, hospital_stays=stays,
                             facilities=facilities("Больница 1", "Больница 2"))
    hosp = reports.hospital_batch(reg, PERIOD_2000, AS_OF)
    assert hosp.where(F.col("cohort") == "I21_stac_pd").count() == 4
    assert hosp.where(F.col("cohort") == "I60-I66_stac_pd").count() == 0
    work = reports.working_age_batch(reg, PERIOD_2000, AS_OF)
    assert work.where(F.col("cohort") == "I21_stac_pd").count() == 2
    fixed = reports.corrected_batches(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").collect()
    assert [(r.family, r.clinic_name, r.death_facility_name) for r in fixed if r.family == "hospital"] == [("hospital", "B", "Больница 2")]


def test_each_slot_cell_is_its_own_maximum(spark):
    reg = _hospital_register(spark, [cert(1)], [
        cause(1, 1, "I21.0"), cause(1, 5, "A00", "b", "10 d"), cause(1, 5, "Z99", "a", "9 d"),
    ])
    r = reports.hospital_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").first()
    assert (r.disease_5, r.period_5, r.icd_5) == ("b", "9 d", "Z99")


def test_sex_display_and_segments(spark):
    certs = [cert(1, sex=0), cert(2, sex=1), cert(3, sex=9), cert(4, sex=None)]
    for c in range(4):
        certs[c] = certs[c][:6] + (certs[c][6], dt.datetime(1960, 1, 1)) + certs[c][8:]
    reg = _hospital_register(spark, certs, [cause(i, 1, "I21.0") for i in range(1, 5)])
    hosp = {r.cert_number: r.sex_code for r in reports.hospital_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").collect()}
    assert [hosp[f"45 {i:06d}"] for i in range(1, 5)] == [2, 1, 1, 1]
    work = reports.working_age_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").collect()
    assert sorted((r.cert_number, r.segment) for r in work) == [("45 000001", "women"), ("45 000002", "men")]


def test_age_limits_use_completed_years_not_stored_age(spark):
    certs = [
        cert(1, born_at=dt.datetime(1984, 6, 15), stored_age=16),
        cert(2, born_at=dt.datetime(1984, 6, 16), stored_age=16),
        cert(3, born_at=dt.datetime(1941, 1, 1), sex=1),
        cert(4, born_at=dt.datetime(1940, 1, 1), sex=1),
        cert(5, born_at=dt.datetime(1946, 1, 1), sex=0),
        cert(6, born_at=dt.datetime(1945, 1, 1), sex=0),
    ]
    reg = make_register(spark, certificates=certs, causes=[cause(i, 1, "I21.0") for i in range(1, 7)])
    work = reports.working_age_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd")
    assert sorted(r.cert_number for r in work.collect()) == ["45 000001", "45 000003", "45 000005"]


def test_working_age_batch_applies_no_place_filter(spark):
    reg = make_register(spark, certificates=[cert(1, born_at=dt.datetime(1960, 1, 1))], causes=[cause(1, 1, "I21.0")])
    assert reports.working_age_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").count() == 1
    assert reports.hospital_batch(reg, PERIOD_2000, AS_OF).count() == 0


def test_equal_headers_merge_and_raw_times_keep_rows_apart(spark):
    same = dict(cert_number="45 000001", issued_at=dt.datetime(2000, 6, 16, 9, 0))
    reg = _hospital_register(spark, [cert(1, **same), cert(2, **same)], [cause(1, 1, "I21.0"), cause(2, 1, "I21.0")])
    assert reports.hospital_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").count() == 1
    reg = _hospital_register(spark, [cert(1, **same), cert(2, cert_number="45 000001", issued_at=dt.datetime(2000, 6, 16, 11, 0))],
                             [cause(1, 1, "I21.0"), cause(2, 1, "I21.0")])
    rows = reports.hospital_batch(reg, PERIOD_2000, AS_OF).where(F.col("cohort") == "I21_stac_pd").collect()
    assert len(rows) == 2 and {r.issue_date for r in rows} == {"16.06.2000"}


def test_dates_are_formatted_and_empty_text_is_null(spark):
    reg = _hospital_register(spark, [cert(1, died_at=dt.datetime(2000, 3, 5, 1, 0))], [cause(1, 1, "I21.0", disease="")])
    r = reports.hospital_batch(reg, PERIOD_2000, AS_OF).first()
    assert r.death_date == "05.03.2000" and r.disease_1 is None


def test_address_at_death_prefers_latest_begin_and_keeps_rows(spark):
    addrs = [
        (1, 1001, 0, dt.datetime(1990, 1, 1), None, "ул. Старая, 1", "г. Город, ул. Старая, 1"),
        (2, 1001, 0, dt.datetime(1999, 1, 1), None, "ул. Новая, 2", "г. Город, ул. Новая, 2"),
        (3, 1001, 1, dt.datetime(2001, 1, 1), None, "ул. Будущая, 3", "г. Город, ул. Будущая, 3"),
    ]
    reg = make_register(spark, certificates=[cert(1), cert(2)], addresses=addrs)
    got = {r.cert_id: r for r in asof_address(reg.certificates, reg.addresses).collect()}
    assert len(got) == 2
    assert (got[1].registered_address, got[1].actual_address, got[1].n_registered_valid) == ("ул. Новая, 2", None, 2)
    assert (got[2].registered_address, got[2].n_registered_valid) == (None, 0)
