"""Landing the register's relations from the source system as typed tables.

Each relation is read with its declared schema (a drifted source stops the
job before any data moves), empty strings become null as the source system
treats them, and the result is written as a new version of a landed table.
The returned profile counts rows and non-null values per column of what was
landed, read back from the landed files.

Two sources are supported, a folder of Parquet extracts and a JDBC connection.
Both are read in parallel ranges of each relation's first column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortstat.schemas import RELATIONS, SOURCE_RELATIONS
from mortstat.sinks.export import latest_version, mark_complete, new_version
from mortstat.sources.tables import SchemaMismatch, check_schema, read_relation


def key_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[Column]:
    """Conditions that split a whole-number column into at most ``parts`` ranges.

    Every row meets exactly one of them: the first range has no lower end and takes the nulls too, the last has no upper end.
    """
    if low is None or high is None or parts < 2:
        return [F.lit(True)]
    cuts = sorted({low + (high - low + 1) * i // parts for i in range(1, parts)} - {low})
    if not cuts:
        return [F.lit(True)]
    column = F.col(key)
    inner = [(column >= a) & (column < b) for a, b in zip(cuts, cuts[1:])]
    return [(column < cuts[0]) | column.isNull(), *inner, column >= cuts[-1]]


@dataclass
class ParquetSource:
    """A folder of Parquet extracts, each read in ``partitions`` ranges of its first column.

    The ranges are filters that reach the scans, so a range reads only the row groups
    whose keys it may hold; extracts are best written in the order of that column.
    """

    folder: str
    partitions: int = 8

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        rows, first = read_relation(spark, self.folder, name, schema), schema.fields[0]
        if not isinstance(first.dataType, T.IntegralType):
            return rows
        low, high = rows.agg(F.min(first.name), F.max(first.name)).first()
        return reduce(DataFrame.unionAll, [rows.where(within) for within in key_ranges(first.name, low, high, self.partitions)])


def declared_columns(name: str, found: T.StructType, declared: T.StructType) -> list[Column]:
    """The declared columns, taken from a table as a database reports it.

    Names match without regard to case, and whole numbers may arrive as decimals. A missing
    column, or one of another kind, raises ``SchemaMismatch``.
    """
    have = {f.name.lower(): f for f in found.fields}
    as_declared = []
    for f in declared.fields:
        if source := have.get(f.name.lower()):
            number = isinstance(f.dataType, T.IntegralType) and isinstance(source.dataType, (T.IntegralType, T.DecimalType))
            as_declared.append(T.StructField(f.name, f.dataType if number else source.dataType))
    check_schema(name, T.StructType(as_declared), declared)
    return [F.col(have[f.name.lower()].name).cast(f.dataType).alias(f.name) for f in declared.fields]


@dataclass
class JdbcSource:
    """A relational source read in ``partitions`` parallel ranges of the first column.

    ``tables`` maps our relation names to the source's table names; the range
    bounds come from one ``min``/``max`` query per relation. Times are read without a
    time zone, ``fetch_rows`` rows at a time.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    partitions: int = 64
    fetch_rows: int = 10_000

    def bounds_query(self, name: str, schema: T.StructType) -> str:
        key = schema.fields[0].name
        return f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {self.tables.get(name, name)}) b"

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        table = self.tables.get(name, name)
        key = schema.fields[0].name
        properties = {"preferTimestampNTZ": "true", "fetchsize": str(self.fetch_rows)} | self.properties
        low, high = spark.read.jdbc(self.url, self.bounds_query(name, schema), properties=properties).first()
        columns = ", ".join(f.name for f in schema.fields)
        query = f"(SELECT {columns} FROM {table}) t"
        df = spark.read.jdbc(
            self.url, query, column=key, lowerBound=int(low or 0), upperBound=int(high or 0) + 1,
            numPartitions=self.partitions, properties=properties,
        )
        return df.select(*declared_columns(name, df.schema, schema))


def blanks_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def land_relation(spark: SparkSession, source, name: str, landing_root: str, schema: T.StructType | None = None) -> str:
    """Land one relation as a new version below ``landing_root/name``; return its path."""
    declared = schema if schema is not None else RELATIONS[name]
    path = new_version(f"{landing_root.rstrip('/')}/{name}")
    blanks_to_null(source.read(spark, name, declared)).write.parquet(path)
    mark_complete(spark, path)
    return path


def read_landed(spark: SparkSession, landing_root: str, name: str) -> DataFrame:
    """The current landed version of a relation."""
    path = latest_version(spark, f"{landing_root.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"{name} has not been landed below {landing_root}")
    return spark.read.schema(RELATIONS[name]).parquet(path)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, non_null), from one aggregation."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', __c{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"'{table_name}' AS table_name", "__n AS n_rows", f"stack({len(cols)}, {stack}) AS (column_name, non_null)").select(
        "table_name", "column_name", "n_rows", F.col("non_null").cast("bigint").alias("non_null")
    )


def extract_source_tables(spark: SparkSession, source, landing_root: str, names: list[str] | None = None) -> DataFrame:
    """Land every relation and profile the landed tables."""
    out = None
    for name in names or SOURCE_RELATIONS:
        land_relation(spark, source, name, landing_root)
        p = profile(read_landed(spark, landing_root, name), name)
        out = p if out is None else out.unionByName(p)
    return out


__all__ = ["JdbcSource", "ParquetSource", "SchemaMismatch", "extract_source_tables", "land_relation", "profile", "read_landed"]
