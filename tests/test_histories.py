"""Stays and attachments matched to certificates, on made-up histories with known answers."""

from __future__ import annotations

import datetime as dt

from builders import cause, cert, facilities, make_register

from mortstat.functions.codes import repaired_icd
from mortstat.operators import quality
from mortstat.operators.hospital import OUTCOME_DIED
from mortstat.plans import histories

ALIVE = 92094157
DEATH = dt.datetime(2023, 6, 30, 12)


def _day(before, hour=9):
    return dt.datetime(2023, 6, 30, hour) - dt.timedelta(days=before)


def test_days_that_stays_share_count_once(spark):
    stays = [
        (1, 1, 1, _day(400), _day(360), ALIVE),  # five days of it lie in the last year
        (2, 1, 2, _day(20), _day(10), ALIVE), (3, 2, 3, _day(15), _day(8), ALIVE), (4, 2, 4, _day(18), _day(17), ALIVE),
        (5, 1, 5, _day(3), None, ALIVE), (6, 1, None, _day(1), None, OUTCOME_DIED), (7, 2, 7, _day(1), _day(1), ALIVE),
        (8, 1, 8, _day(500), _day(366), ALIVE), (9, 1, 9, _day(-2), _day(-5), ALIVE), (10, 3, 1, _day(5), _day(1), ALIVE),
    ]
    cards = [(1, 7, DEATH), (2, 7, DEATH), (3, None, DEATH)]
    certs = [cert(1, person_id=7, died_at=DEATH), cert(2, person_id=8, died_at=DEATH), cert(3, person_id=7, died_at=dt.datetime(2022, 12, 31))]
    found = histories.hospital_days_before_death(make_register(spark, certificates=certs, patient_cards=cards, hospital_stays=stays))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 7, 5 + 13 + 1 + 2, 7), (2, 8, 0, 0, None)]


def test_each_fatal_stay_gets_the_certificate_of_its_death(spark):
    certs = [cert(i, person_id=7, died_at=DEATH) for i in (1, 2)] + [cert(3, person_id=7, died_at=_day(30)), cert(4, person_id=8, died_at=DEATH, kind=3)]
    stays = [
        (1, 1, 5, _day(3), _day(0), OUTCOME_DIED), (2, 1, 6, _day(40), _day(20), OUTCOME_DIED), (3, 1, 6, _day(3), None, OUTCOME_DIED),
        (4, 1, 6, _day(3), _day(1), OUTCOME_DIED), (5, 1, 6, _day(3), _day(0), ALIVE), (6, 2, 6, _day(3), None, OUTCOME_DIED),
    ]
    diagnoses = [(1, 1, 2, "I21.1"), (2, 1, 2, " i22.0"), (3, 1, 2, " "), (4, 1, 1, "J18"), (5, 2, 2, "I63.9"), (6, 3, 1, "I22")]
    causes = [cause(2, 1, "J18.9"), cause(2, 2, "I22.1"), cause(3, 1, "I21.1")]
    reg = make_register(spark, certificates=certs, causes=causes, hospital_stays=stays, patient_cards=[(1, 7, DEATH), (2, 8, DEATH)], stay_diagnoses=diagnoses)
    assert sorted(map(tuple, histories.final_diagnosis_vs_certificate(reg).collect())) == [
        (1, 2, 5, "I22", "I22", "same"), (2, 3, 6, "I63", "I21", "same_letter"), (3, 2, 6, None, "I22", None),
    ]


def test_a_history_is_found_on_the_other_record_of_the_person(spark):
    unnamed = {"surname": None, "first_name": None, "patronymic": None, "died_at": DEATH}
    certs = [
        cert(1, person_id=1, died_at=DEATH), cert(2, person_id=2, died_at=DEATH),  # one name and birth, two records
        cert(3, person_id=9, **unnamed), cert(4, person_id=9, **unnamed), cert(5, person_id=3, surname="Петров", died_at=DEATH),
    ]
    attached = [
        (1, 1, "А-клиника", dt.datetime(2000, 1, 1), None, 100961856), (2, 1, "Я-клиника", dt.datetime(2000, 1, 1), _day(6), 100961856),
        (3, 9, "Б-клиника", dt.datetime(2000, 1, 1), None, 100961856), (4, 3, "", dt.datetime(2000, 1, 1), None, 100961856),
    ]
    reg = make_register(
        spark, certificates=certs, registrations=attached, facilities=facilities("Больница 1", "Больница 2"), patient_cards=[(1, 2, DEATH), (2, 9, DEATH)],
        hospital_stays=[(1, 1, 1, _day(3), None, OUTCOME_DIED), (2, 1, 2, _day(9), None, OUTCOME_DIED), (3, 2, 1, _day(3), None, OUTCOME_DIED)],
    )
    assert sorted(map(tuple, histories.person_history_across_duplicates(reg).collect())) == [
        (1, 2, "А-клиника", "Больница 2", False, True), (2, 2, "А-клиника", "Больница 2", True, False),
        (3, 1, "Б-клиника", "Больница 1", False, False), (4, 1, "Б-клиника", "Больница 1", False, False), (5, 1, None, None, False, False),
    ]


def test_codes_are_repaired_once_and_for_all(spark):
    typed = {
        "I21.4": "I21.4", " i21 ": "I21", "I214": "I21.4", "І21,4": "I21.4", "с50.9*": "C50.9", "J18+": "J18", "J18++": None,
        "I2144": None, "21.4": None, "": None, " \t": None, None: None, "I21.": None, "к70,3 ": "K70.3",
    }
    causes = make_register(spark, causes=[(i, 1, "x", None, c) for i, c in enumerate(typed)] + [(0, 1, "x", None, "I21.4")]).causes
    lines = quality.repair_cause_codes(causes)
    assert {r.icd: r.repaired_icd for r in lines.collect()} == typed and lines.count() == len(typed) + 1
    outcomes = {r.icd: r.outcome for r in lines.collect()}
    assert [outcomes[c] for c in ("I21.4", " i21 ", "J18++", "", " \t", None)] == ["valid", "repaired", "unrepairable", "missing", "missing", "missing"]
    again = lines.where("repaired_icd is not null").select("repaired_icd", repaired_icd(lines["repaired_icd"]).alias("again"))
    assert again.where("repaired_icd <> again or again is null").isEmpty()
    tables = quality.repaired_cause_tables(lines)
    assert tables["causes_repaired"].schema.names == causes.columns and tables["causes_repaired"].count() == len(typed) + 1
    assert tables["causes_unrepaired"].count() == 7


def test_attachments_end_with_the_person(spark):
    as_of = dt.datetime(2023, 7, 10, 12)
    certs = [
        cert(1, person_id=7, died_at=_day(9), issued_at=None), cert(2, person_id=7, died_at=DEATH), cert(3, person_id=8, died_at=_day(-20)),
        cert(4, person_id=9, died_at=DEATH, surname=None, born_at=None), cert(5, person_id=10, died_at=DEATH, kind=3),
    ]
    attached = [
        (1, 7, "А", _day(900), None, 1), (2, 7, "Б", _day(900), _day(0, 23), 1), (3, 7, None, _day(900), _day(-1, 0), None),
        (4, 7, "В", _day(-3), None, 1), (5, 7, "Г", _day(0, 12), _day(-40), 1), (6, 7, "Д", _day(-30), _day(-40), 1),
        *((10 + person, person, "А", _day(900), None, 1) for person in (8, 9, 10, 11)),
    ]
    reg = make_register(spark, certificates=certs, registrations=attached)
    marked = histories.end_attachments_at_death(reg, as_of)
    found = sorted(tuple(r)[:1] + tuple(r)[4:] for r in histories.attachments_past_death(marked, as_of).collect())
    assert found == [
        (1, "close", None, DEATH, 10), (3, "close", _day(-1, 0), DEATH, 1), (4, "void", None, None, 8),
        (5, "void", _day(-40), None, 10), (6, "void", _day(-40), None, 0),
    ]
    closed = histories.corrected_attachments(marked)
    assert closed.schema.names == reg.registrations.schema.names
    ends = {1: DEATH, 3: DEATH}
    assert sorted(map(tuple, closed.collect())) == [(*a[:4], ends.get(a[0], a[4]), a[5]) for a in attached if a[0] not in (4, 5, 6)]
    again = histories.end_attachments_at_death(reg.replace("registrations", closed), as_of)
    assert histories.attachments_past_death(again, as_of).isEmpty()
