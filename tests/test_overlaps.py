"""Overlapping attachments: pairing by calendar year returns exactly the pairs that overlap."""

from __future__ import annotations

import datetime as dt

from compare import diff, rows_of_spark
from conftest import folder

from mortstat.operators.temporal import ATTACHMENT_PURPOSES, registration_overlaps
from mortstat.schemas import RELATIONS
from mortstat.sources.tables import register

PURPOSE = 100961856


def _pairs(df):
    return rows_of_spark(df, ["person_id", "reg_id_a", "reg_id_b", "same_clinic"])


def _plain(spark, regs):
    """All pairs of a person, by the definition of an overlap."""
    regs.createOrReplaceTempView("attachments")
    purposes = ", ".join(map(str, ATTACHMENT_PURPOSES))
    return _pairs(spark.sql(f"""
        WITH r AS (SELECT * FROM attachments WHERE purpose_id IN ({purposes}) AND begin_at IS NOT NULL)
        SELECT a.person_id, a.reg_id AS reg_id_a, b.reg_id AS reg_id_b, coalesce(a.clinic_name = b.clinic_name, false) AS same_clinic
        FROM r a JOIN r b ON a.person_id = b.person_id AND a.reg_id < b.reg_id
        WHERE (b.end_at IS NULL OR a.begin_at < b.end_at) AND (a.end_at IS NULL OR b.begin_at < a.end_at)"""))


def test_pairs_equal_a_plain_join_on_the_register(spark):
    for scale in ("sf0.01", "odd"):
        regs = register(spark, folder(scale)).registrations
        found, plain = _pairs(registration_overlaps(regs)), _plain(spark, regs)
        assert found == plain, diff(found, plain)


def test_open_reversed_long_and_endless_intervals(spark):
    # Made-up attachments of one person: open ends, a reversed (dirty) interval,
    # intervals spanning many years and two identical entries.
    d = dt.datetime
    rows = [
        (1, 7, "Поликлиника 1", d(2001, 3, 1), None, PURPOSE),
        (2, 7, "Поликлиника 2", d(2010, 5, 1), d(2012, 1, 1), PURPOSE),
        (3, 7, "Поликлиника 2", d(2011, 12, 31), d(2011, 6, 1), PURPOSE),
        (4, 7, None, d(1999, 1, 1), d(2001, 3, 2), PURPOSE),
        (5, 7, "Поликлиника 3", d(2020, 1, 1), None, PURPOSE),
        (6, 7, "Поликлиника 3", d(2020, 1, 1), None, PURPOSE),
        (7, 8, "Поликлиника 1", d(2015, 1, 1), d(2016, 1, 1), PURPOSE),
        (8, 8, "Поликлиника 1", d(2016, 1, 1), d(2017, 1, 1), PURPOSE),
        (9, 7, "Поликлиника 4", d(2005, 1, 1), d(2006, 1, 1), 1),
        (10, 9, "Поликлиника 4", d(2005, 1, 1), d(9999, 12, 31), PURPOSE),
        (11, 9, "Поликлиника 4", d(2007, 1, 1), None, PURPOSE),
    ]
    regs = spark.createDataFrame(rows, RELATIONS["registrations"])
    found, plain = _pairs(registration_overlaps(regs)), _plain(spark, regs)
    assert found == plain, diff(found, plain)
    assert (9, 10, 11, True) in plain
    assert (7, 5, 6, True) in plain and (7, 1, 2, False) in plain
    assert not any(p[0] == 8 for p in plain)
