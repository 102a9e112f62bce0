"""Small registers built in memory for hand-made cases.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mortstat.schemas import RELATIONS
from mortstat.sources.tables import Register

DEATH = dt.datetime(2000, 6, 15, 10, 0)
BIRTH = dt.datetime(1950, 1, 1)


def cert(cert_id, *, person_id=None, facility_id=1, cert_number=None, issued_at=None, status="окончательное", sex=1,
         born_at=BIRTH, died_at=DEATH, stored_age=None, surname="Иванов", first_name="Иван", patronymic="Иванович", kind=2):
    return (
        cert_id, person_id if person_id is not None else 1000 + cert_id, facility_id,
        cert_number or f"45 {cert_id:06d}", issued_at or died_at + dt.timedelta(days=1) if died_at else issued_at, status, sex,
        born_at, died_at, stored_age if stored_age is not None else 50, surname, first_name, patronymic, kind,
    )


def cause(cert_id, slot, icd, disease=None, period=None):
    return (cert_id, slot, disease if disease is not None else f"болезнь {icd}", period, icd)


def make_register(spark, **tables) -> Register:
    reg = Register(spark, "/nonexistent")
    for name, schema in RELATIONS.items():
        rows = tables.get(name, [])
        reg = reg.replace(name, spark.createDataFrame(rows, schema))
    return reg


def facilities(*names):
    return [(i + 1, n, f"{i + 1:04d}") for i, n in enumerate(names)]
