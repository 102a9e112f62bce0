"""Landing the register: typed, blanks as null, profiled, replaced on rerun."""

from __future__ import annotations

import pytest
from conftest import folder
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortstat.schemas import RELATIONS
from mortstat.sources import extract
from mortstat.sources.tables import SchemaMismatch, read_relation


def test_landed_tables_equal_source_with_blanks_as_null(spark, scratch):
    src = extract.ParquetSource(folder("odd"))
    prof = extract.extract_source_tables(spark, src, scratch, ["causes", "death_details"])
    for name in ("causes", "death_details"):
        source = read_relation(spark, folder("odd"), name)
        expected = extract.blanks_to_null(source)
        landed = extract.read_landed(spark, scratch, name)
        assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    rows = {(r.table_name, r.column_name): (r.n_rows, r.non_null) for r in prof.collect()}
    src_causes = read_relation(spark, folder("odd"), "causes")
    n = src_causes.count()
    blanks = src_causes.where(F.col("icd").isNull() | (F.col("icd") == "")).count()
    assert rows[("causes", "icd")] == (n, n - blanks)


def test_rerun_replaces_the_landed_table(spark, scratch):
    src = extract.ParquetSource(folder("sf0.001"))
    extract.extract_source_tables(spark, src, scratch, ["facilities"])
    extract.extract_source_tables(spark, src, scratch, ["facilities"])
    assert extract.read_landed(spark, scratch, "facilities").count() == read_relation(spark, folder("sf0.001"), "facilities").count()


def test_mistyped_column_stops_the_read(spark):
    wrong = T.StructType([T.StructField("cert_id", T.StringType()), *RELATIONS["death_details"].fields[1:]])
    with pytest.raises(SchemaMismatch):
        read_relation(spark, folder("sf0.001"), "death_details", wrong)
    missing = T.StructType([*RELATIONS["death_details"].fields, T.StructField("extra", T.StringType())])
    with pytest.raises(SchemaMismatch):
        read_relation(spark, folder("sf0.001"), "death_details", missing)


def test_jdbc_reads_in_ranges_of_the_first_column():
    src = extract.JdbcSource("jdbc:example://register", tables={"certificates": "REGISTER_CERTIFICATES"}, partitions=16)
    q = src.bounds_query("certificates", RELATIONS["certificates"])
    assert "MIN(cert_id)" in q and "MAX(cert_id)" in q and "REGISTER_CERTIFICATES" in q


def test_columns_as_a_database_reports_them_become_the_declared_ones(spark):
    declared = RELATIONS["causes"]
    reported = T.StructType([
        T.StructField(f.name.upper(), T.DecimalType(19, 0) if isinstance(f.dataType, T.IntegralType) else f.dataType) for f in declared.fields
    ])
    rows = spark.createDataFrame([], reported)
    found = rows.select(*extract.declared_columns("causes", rows.schema, declared))
    assert [(f.name, f.dataType) for f in found.schema.fields] == [(f.name, f.dataType) for f in declared.fields]
    with pytest.raises(SchemaMismatch):
        extract.declared_columns("causes", T.StructType(reported.fields[1:]), declared)
    with pytest.raises(SchemaMismatch):
        extract.declared_columns("causes", T.StructType([T.StructField("CERT_ID", T.StringType()), *reported.fields[1:]]), declared)


def test_parquet_is_read_in_ranges_that_reach_the_scan_and_lose_no_row(spark, scratch):
    keys = [None, None, -5, 0, 1, 2, 2, 3, 7, 8, 15, 16, 31, 99, 99]
    schema = RELATIONS["death_details"]
    spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], schema).write.parquet(f"{scratch}/death_details.parquet")
    for partitions in (1, 2, 3, 8, 500):
        read = extract.ParquetSource(scratch, partitions).read(spark, "death_details", schema)
        assert sorted(int(r.place) for r in read.collect()) == list(range(len(keys)))
    plan = extract.ParquetSource(scratch, 3).read(spark, "death_details", schema)._jdf.queryExecution().executedPlan().toString()
    pushed = [line.split("PushedFilters: ")[1].split("ReadSchema")[0] for line in plan.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 3 and "LessThan(cert_id,30)" in pushed[0] and "GreaterThanOrEqual(cert_id,30), LessThan(cert_id,65)" in pushed[1]
    assert "GreaterThanOrEqual(cert_id,65)" in pushed[2]


def test_ranges_of_few_or_no_keys():
    for low, high in ((None, None), (4, 4)):
        assert len(extract.key_ranges("k", low, high, 8)) == 1
    assert len(extract.key_ranges("k", 4, 5, 8)) == 2
