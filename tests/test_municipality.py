"""The municipality of a full address text, on made-up addresses."""

from __future__ import annotations

from pyspark.sql import functions as F

from mortstat.functions.codes import municipality


def test_municipality_of_odd_address_texts(spark):
    rows = [
        ("194108, Приозёрная обл., г. Веринск, ул. Заречная, д. 42",),
        ("192328, ПРИОЗЁРНАЯ ОБЛ., Г. ЛЕСЁВО, УЛ. ВЕСЕННЯЯ, Д. 8",),
        ("  188335, Приозёрная обл.,   Степной  р-н , с. Веречинск  ",),
        ("194108, Приозёрная обл.",),
        ("194108, Приозёрная обл., , ул. Заречная",),
        ("",),
        (None,),
    ]
    got = [r.m for r in spark.createDataFrame(rows, "t string").select(municipality(F.col("t")).alias("m")).collect()]
    assert got == ["г. веринск", "г. лесёво", "степной р-н", None, None, None, None]
