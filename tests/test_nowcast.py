"""Late certificates are expected at the pace of earlier months."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import cause, cert, make_register

from mortstat.plans.nowcast import nowcast_cohort_deaths


def test_recent_months_grow_as_earlier_ones_did(spark):
    # Deaths on the 5th of a month of 2024, and the month in which each certificate was issued.
    issued = {9: [9, 9, 10, 11], 10: [10, 10, 10, 11], 11: [11, 11], 12: [12, 12, 13]}
    pairs = [(died, month) for died, months in issued.items() for month in months]
    certs = [
        cert(i, died_at=dt.datetime(2024, died, 5), issued_at=dt.datetime(2024 + (month > 12), (month - 1) % 12 + 1, 6))
        for i, (died, month) in enumerate(pairs)
    ]
    certs.append(cert(90, died_at=dt.datetime(2024, 12, 5), status=" Взамен окончательного"))
    reg = make_register(spark, certificates=certs, causes=[cause(c[0], 1, "I21.1") for c in certs])
    rows = {(r.cohort, r.month.month): tuple(r)[2:] for r in nowcast_cohort_deaths(reg).collect()}
    assert len(rows) == 228
    # Within a month 7 certificates of September to November became 9; within the second month 7 of September and October became 8.
    first, second = 9 / 7, 8 / 7
    assert rows[("I21_stac_pd", 12)] == (2, pytest.approx(2 * first * second), 3)
    assert rows[("I21_stac_pd", 11)] == (2, pytest.approx(2 * second), 2)
    assert rows[("I21_stac_pd", 10)] == (4, 4.0, 4) and rows[("I22_stac_pd", 12)] == (0, 0.0, 0)
