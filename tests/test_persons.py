"""The certificate in force per person, kept as a table merged by person_id."""

from __future__ import annotations

import datetime as dt

from builders import cert
from compare import diff, rows_of_spark
from conftest import folder
from pyspark.sql import functions as F

from mortstat.operators import persons
from mortstat.schemas import RELATIONS
from mortstat.sources.tables import register


def test_merging_arrivals_equals_recomputing_and_is_idempotent(spark):
    certs = register(spark, folder("odd")).certificates
    cut = certs.agg(F.percentile_approx("issued_at", 0.5)).first()[0]
    early = certs.where(F.col("issued_at") <= F.lit(cut))
    late = certs.where(~(F.col("issued_at") <= F.lit(cut)) | F.col("issued_at").isNull())
    current = persons.latest_certificate(early)
    merged = persons.merge_latest(current, certs, late)
    want = rows_of_spark(persons.latest_certificate(certs))
    got = rows_of_spark(merged)
    assert got == want, diff(got, want)
    again = rows_of_spark(persons.merge_latest(merged, certs, late))
    assert again == got
    assert rows_of_spark(persons.merge_latest(None, certs, certs)) == want


def test_kept_table_merges_by_person_and_a_rerun_changes_nothing(spark, scratch):
    first = spark.createDataFrame([cert(1, person_id=7), cert(2, person_id=8)], RELATIONS["certificates"])
    later = spark.createDataFrame([cert(3, person_id=8, issued_at=dt.datetime(2001, 1, 1))], RELATIONS["certificates"])
    one = persons.keep_latest(spark, persons.latest_certificate(first), scratch)
    assert persons.keep_latest(spark, persons.latest_certificate(first), scratch) == one
    two = persons.keep_latest(spark, persons.latest_certificate(first.unionByName(later)), scratch)
    kept = {r.person_id: (r.current_cert_id, r.certificates) for r in spark.read.parquet(two).collect()}
    assert two != one and kept == {7: (1, 1), 8: (3, 2)}


def test_any_final_certificate_closes_a_preliminary_one(spark):
    preliminary, issued = "предварительное", dt.datetime(2025, 8, 1, 9, 0)
    rows = [
        cert(1, person_id=1, status=f" {preliminary.upper()} ", issued_at=issued),
        cert(2, person_id=1, status=preliminary, died_at=None),  # another preliminary one, without an issue time, closes nothing
        cert(3, person_id=2, status=preliminary, issued_at=issued),
        cert(4, person_id=2, status="Окончательное", died_at=None),  # issued nobody knows when
        cert(5, person_id=3, status=preliminary, issued_at=issued),
        cert(6, person_id=3, status="взамен предварительного", issued_at=dt.datetime(2020, 1, 1)),
        cert(7, person_id=4, status=preliminary, issued_at=issued),
        cert(8, person_id=4, status=None),
    ]
    found = persons.preliminary_without_final(spark.createDataFrame(rows, RELATIONS["certificates"]))
    assert sorted(map(tuple, found.collect())) == [(1, 1, issued, 14), (2, 1, None, None), (7, 4, issued, 14)]


def test_linked_persons_form_groups_through_long_chains(spark):
    # Made-up certificates 0 to 300: neighbours share a person id and a name in turn. Then a pair, a loner and two nameless ones.
    chain = [cert(i, person_id=5000 + i // 2, surname=f"Сидоров{(i + 1) // 2}") for i in range(301)]
    pair = [cert(400, person_id=1, surname=" Ёжиков "), cert(401, person_id=2, surname="ЕЖИКОВ"), cert(402, person_id=3, surname="Ежиков", born_at=dt.datetime(1951, 1, 1))]
    nameless = [(i, None, *cert(i, surname=None)[2:]) for i in (500, 501)]
    found = persons.link_duplicate_persons(spark.createDataFrame(chain[::-1] + pair + nameless, RELATIONS["certificates"]))
    expected = [(i, 0, 301) for i in range(301)] + [(400, 400, 2), (401, 400, 2), (402, 402, 1), (500, 500, 1), (501, 501, 1)]
    assert sorted(map(tuple, found.collect())) == expected
