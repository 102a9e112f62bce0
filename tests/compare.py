"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RELATIONS = [
    "certificates", "causes", "death_details", "facilities", "registrations",
    "addresses", "patient_cards", "hospital_stays", "report_requests",
    "stay_diagnoses", "population",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RELATIONS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of_spark(df, columns=None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql: str, columns, digits: int = 6) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in res.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return (
        f"spark {sum(spark_rows.values())} rows, duckdb {sum(duck_rows.values())} rows\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )
