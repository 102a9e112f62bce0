"""Exporting line lists: one export per cohort (and sex segment), with counts.

Exports are CSV with a header row of labels, the reports' display labels or the
caller's, partitioned by cohort (and segment), each sorted by facility name with
nulls last, in code-point order or a language's alphabetical one. The sort is a
global range-partitioned ``orderBy``, so a large cohort is written by many
tasks in parallel while its files, read in part order, stay sorted.

Every export run writes a new version folder below the caller's root; the
newest complete version (the one holding ``_COMPLETE``) is the current export
for that period, so a rerun replaces all cohort exports at once without
deleting anything, and a failed run never leaves a half-written current one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortstat.schemas import COMMON_COLUMNS, EXTENDED_COLUMNS, EXTENDED_LABELS

COMPLETE = "_COMPLETE"
# Row counts per export, kept in the version folder; readers of the exports skip it.
COUNTS = "_counts"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the marker that makes a written version current."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder below ``root``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith("version=")),
        reverse=True,
    )
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/{COMPLETE}")):
            return f"{root.rstrip('/')}/{name}"
    return None


def _labelled(rows: DataFrame, keys: list[str], columns: list[str], labels: Sequence[str] | None) -> DataFrame:
    """The columns under ``labels``, by position; under their own names if there are none."""
    labels = columns if labels is None else labels
    if len(labels) < len(columns):
        raise ValueError(f"{len(labels)} labels for {len(columns)} columns")
    return rows.select(*keys, *[F.col(c).alias(label) for c, label in zip(columns, labels)])


def write_line_lists(
    rows: DataFrame,
    path: str,
    keys: list[str],
    extended: set[str] = frozenset(),
    mode: str = "errorifexists",
    labels: Sequence[str] | None = EXTENDED_LABELS,
    language: str | None = None,
) -> None:
    """Write ``rows`` below ``path`` partitioned by ``keys``, sorted, labels last.

    Cohorts in ``extended`` get the 31 extended columns, the others the 30
    common ones. ``labels`` head the columns by position; None keeps the column names. ``language`` sorts facility names by
    its alphabet (``ru``: Ё beside Е, capitals beside small letters).
    """
    name = F.collate("facility_name", language) if language else F.col("facility_name")
    order = [F.col(k) for k in keys] + [F.asc_nulls_last(name), F.asc_nulls_last("cert_number")]
    parts = []
    if extended:
        parts.append((rows.where(F.col("cohort").isin(*extended)), EXTENDED_COLUMNS))
    parts.append((rows.where(~F.col("cohort").isin(*extended)) if extended else rows, COMMON_COLUMNS))
    for i, (df, columns) in enumerate(parts):
        (
            _labelled(df.orderBy(*order), keys, columns, labels)
            .write.mode("append" if i else mode)
            .partitionBy(*keys)
            .option("header", True)
            .csv(path)
        )


def export_counts(rows: DataFrame, keys: list[str], listing: DataFrame) -> DataFrame:
    """Row counts per export, zeros for the expected exports that got no rows.

    ``listing`` holds every expected key combination (cohorts with no rows
    write no files, yet they are reported with 0).
    """
    written = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"w.{k}"))
        cond = c if cond is None else cond & c
    return listing.alias("l").join(written.alias("w"), cond, "left").select(
        *[F.col(f"l.{k}").alias(k) for k in keys], F.coalesce(F.col("w.rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def export_batch(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    keys: list[str],
    listing: DataFrame,
    extended: set[str] = frozenset(),
    labels: Sequence[str] | None = EXTENDED_LABELS,
    language: str | None = None,
) -> tuple[str, DataFrame]:
    """Export a batch as a new version below ``root``; return (its path, counts as written there)."""
    path = new_version(root)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    write_line_lists(rows, path, keys, extended, labels=labels, language=language)
    counts = export_counts(rows, keys, listing)
    counts.write.parquet(f"{path}/{COUNTS}")
    rows.unpersist()
    mark_complete(spark, path)
    return path, spark.read.schema(counts.schema).parquet(f"{path}/{COUNTS}")
