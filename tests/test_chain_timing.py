"""Onset periods along the causal chain, on made-up certificates."""

from __future__ import annotations

from builders import cause, cert, make_register

from mortstat.functions.dates import onset_minutes
from mortstat.plans.analytics import cause_chain_timing


def _line(cert_id, slot, period):
    return cause(cert_id, slot, "I21.0", period=period)


def test_onset_must_not_shrink_down_the_chain(spark):
    certs = [cert(i) for i in range(1, 7)]
    causes = [
        _line(1, 1, "2 ч"), _line(1, 2, "3 дня"), _line(1, 3, "1 год"),          # consistent
        _line(2, 1, "2 ч"), _line(2, 2, "неизв."), _line(2, 3, "10 мин"),        # unknown slot skipped
        _line(3, 1, "1 мес"), _line(3, 2, "2 недели"), _line(3, 2, "5 лет"),     # longest line of a slot
        _line(4, 1, "минуты"), _line(4, 4, "более 10 лет"),                      # qualifier ignored
        _line(5, 1, "3 сут"),                                                     # one known slot: no row
        _line(6, 1, "5 дн."), _line(6, 2, "около 2 лет"), _line(6, 3, "6 мес."),
    ]
    reg = make_register(spark, certificates=certs, causes=causes)
    got = {r.cert_id: (r.slots_with_onset, r.inconsistent, r.first_bad_slot) for r in cause_chain_timing(reg).collect()}
    assert got == {
        1: (3, False, None),
        2: (2, True, 1),
        3: (2, False, None),
        4: (2, False, None),
        6: (3, True, 2),
    }


def test_all_units_of_a_period_are_added_up(spark):
    day, month, year = 1440, 43200, 525600
    periods = {
        "1 год 2 мес": year + 2 * month, "полгода": year / 2, "2 ч": 120, "около 3 дней": 3 * day, "1 ч 30 мин.": 90, "полчаса": 30, "Более 10 лет": 10 * year,
        "минуты": 1, "неизвестно": None, "5": None, "": None, None: None, "2-3 дня": 3 * day, "год": year,
    }
    rows = spark.createDataFrame([(p,) for p in periods], "period string")
    assert {r.period: r.m for r in rows.select("period", onset_minutes(rows["period"]).alias("m")).collect()} == periods
