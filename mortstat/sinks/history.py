"""A table that keeps every earlier state of a relation, fed by dated extracts.

Each row of the history is one version of a source row: its columns, the date of the first
extract that showed it so (``seen_from``), and the date of the next extract that showed it
changed or not at all (``seen_to``, null while it is current).

Taking in an extract compares it with the current rows alone and writes below
``root/taken_on=<date>`` the rows that are current now and the versions that ended. What
earlier extracts ended is never read or written again, so the work grows with the
extract and not with the length of the history. An extract counts once its folder is marked
complete; one that was cut off is taken in anew without a trace of the first attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortstat.sinks.export import latest_version, mark_complete, new_version

_TAKEN = "taken_on="


def _names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, sorted; nothing if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _taken(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The complete folder of every extract taken in, oldest first."""
    days = [name for name in _names(spark, root) if name.startswith(_TAKEN)]
    found = {dt.date.fromisoformat(day.removeprefix(_TAKEN)): latest_version(spark, f"{root}/{day}") for day in days}
    return {date: folder for date, folder in found.items() if folder}


def _versions(spark: SparkSession, folders: list[str], schema: T.StructType, current: bool) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("seen_from", T.DateType()), T.StructField("seen_to", T.DateType())])
    parts = [part for folder in folders if _names(spark, part := f"{folder}/is_current={str(current).lower()}")]
    return spark.read.schema(stored).parquet(*parts) if parts else spark.createDataFrame([], stored)


def take_in(spark: SparkSession, root: str, extract: DataFrame, key: str, taken_on: dt.date) -> bool:
    """Merge the extract of ``taken_on`` into the history below ``root``; False if that was done before.

    ``key`` is unique and never null in an extract. Extracts come in the order of their
    dates; an older one than the latest is an error, since later versions build on that.
    """
    root = root.rstrip("/")
    taken = _taken(spark, root)
    if taken_on in taken:
        return False
    if taken and taken_on < max(taken):
        raise ValueError(f"the extract of {taken_on} is older than that of {max(taken)}, which was taken in already")
    schema, today = extract.schema, F.lit(taken_on)
    before = _versions(spark, list(taken.values())[-1:], schema, current=True)

    def as_row(columns: list[str]) -> F.Column:
        return F.struct(*[F.col(c) for c in columns])

    old = before.select(F.col(key).alias("_key"), "seen_from", as_row(schema.names).alias("old"))
    new = extract.select(F.col(key).alias("_key"), as_row(schema.names).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    none = F.lit(None).cast("date")

    def version(row: str, seen_from: F.Column, seen_to: F.Column, current: bool) -> F.Column:
        return F.struct(F.col(row).alias("row"), seen_from.alias("seen_from"), seen_to.alias("seen_to"), F.lit(current).alias("is_current"))

    shown = F.when(F.col("new").isNotNull(), version("new", F.when(same, F.col("seen_from")).otherwise(today), none, True))
    ended = F.when(F.col("old").isNotNull() & ~same, version("old", F.col("seen_from"), today, False))
    versions = old.join(new, "_key", "full").select(F.inline(F.array_compact(F.array(shown, ended))))
    path = new_version(f"{root}/{_TAKEN}{taken_on}")
    versions.select("row.*", "seen_from", "seen_to", "is_current").write.partitionBy("is_current").parquet(path)
    mark_complete(spark, path)
    return True


def read_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All versions: the columns of ``schema``, seen_from, seen_to."""
    folders = list(_taken(spark, root.rstrip("/")).values())
    return _versions(spark, folders, schema, current=False).unionByName(_versions(spark, folders[-1:], schema, current=True))


def state_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The relation as the latest extract up to ``date`` showed it, for reports to read in its place."""
    shown = (F.col("seen_from") <= F.lit(date)) & (F.col("seen_to").isNull() | (F.col("seen_to") > F.lit(date)))
    return history.where(shown).drop("seen_from", "seen_to")
