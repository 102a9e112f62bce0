"""Perinatal cause profile on made-up certificates."""

from __future__ import annotations

from builders import cause, cert, make_register

from mortstat.plans.analytics import perinatal_cause_profile


def test_maternal_factors_and_shares(spark):
    certs = [cert(1, kind=3), cert(2, kind=3), cert(3, kind=3), cert(4, kind=3), cert(5, kind=2), cert(6, kind=3, died_at=None)]
    causes = [
        cause(1, 1, "P22.0"), cause(1, 2, "P01.1"),
        cause(2, 1, "P07.3"),
        cause(3, 1, "p04.0"),
        cause(5, 1, "P01.1"),
        cause(6, 1, "P01.1"),
    ]
    reg = make_register(spark, certificates=certs, causes=causes)
    got = {(r.category, r.maternal_factor, r.certificates, round(r.share_of_year, 4)) for r in perinatal_cause_profile(reg).collect()}
    assert got == {("P01", True, 1, 0.25), ("P07", False, 1, 0.25), ("P04", True, 1, 0.25), (None, False, 1, 0.25)}
