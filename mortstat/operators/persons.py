"""Persons behind certificates: the certificate in force, open preliminaries, linkage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortstat.functions.codes import norm_person_part
from mortstat.operators.components import components
from mortstat.sinks.export import latest_version, mark_complete, new_version

# Statuses: of a preliminary certificate, and of those that close it (final, instead of a
# preliminary one, instead of a final one).
PRELIMINARY = "предварительное"
CLOSING = ("окончательное", "взамен предварительного", "взамен окончательного")


def latest_certificate(certificates: DataFrame) -> DataFrame:
    """Per person: the certificate with the latest issued_at (ties: greater cert_id)."""
    best = certificates.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.max(F.struct("issued_at", "cert_id", "status", "died_at")).alias("b"),
        F.count(F.lit(1)).alias("certificates"),
    )
    return best.select(
        "person_id",
        F.col("b.cert_id").alias("current_cert_id"),
        F.col("b.status").alias("current_status"),
        F.col("b.died_at").alias("current_died_at"),
        "certificates",
    )


def merge_latest(current: DataFrame | None, certificates: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest-certificate table after ``arrived`` certificates came in.

    Persons of the arrived certificates are recomputed from ``certificates``
    (the register including the arrivals); every other person keeps its row.
    Merging the same arrivals twice gives the same table.
    """
    touched = arrived.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    fresh = latest_certificate(certificates.join(touched, "person_id", "left_semi"))
    if current is None:
        return fresh
    return current.join(touched, "person_id", "left_anti").unionByName(fresh)


def keep_latest(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Merge ``rows`` of ``latest_certificate`` by person_id into the table below ``root``; return its current path.

    Persons in ``rows`` get their new row, others keep theirs. Rows that the table
    already holds change nothing, and no new version is written.
    """
    path = latest_version(spark, root)
    if path is not None:
        current = spark.read.schema(rows.schema).parquet(path)
        if rows.exceptAll(current).isEmpty():
            return path
        rows = current.join(rows.select("person_id"), "person_id", "left_anti").unionByName(rows)
    path = new_version(root)
    rows.write.parquet(path)
    mark_complete(spark, path)
    return path


def preliminary_without_final(certificates: DataFrame, as_of=dt.datetime(2025, 8, 15, 12, 0)) -> DataFrame:
    """Preliminary certificates of persons who have no final or replacing one, whenever either was issued.

    ``days_open`` runs from the day of issue to that of ``as_of``, null when the issue time is unknown.
    """
    known = certificates.where(F.col("person_id").isNotNull()).withColumn("stage", F.lower(F.trim(F.col("status"))))
    closed = known.where(F.col("stage").isin(*CLOSING)).select("person_id")
    as_of_day = F.to_date(F.lit(str(as_of)).cast("timestamp_ntz"))
    return known.where(F.col("stage") == PRELIMINARY).join(closed, "person_id", "left_anti").select(
        "cert_id", "person_id", "issued_at", F.datediff(as_of_day, F.to_date("issued_at")).alias("days_open")
    )


def _name_key(certificates: DataFrame) -> DataFrame:
    parts = [norm_person_part(F.col(c)) for c in ("surname", "first_name", "patronymic")]
    born = F.to_date("born_at")
    ok = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull() & born.isNotNull()
    return certificates.select(
        "cert_id",
        F.when(ok, F.concat_ws("\u0001", *parts, born.cast("string"))).alias("name_key"),
        "person_id",
    )


def link_duplicate_persons(certificates: DataFrame) -> DataFrame:
    """Groups of certificates linked by person id or by name and birth, directly or through others.

    Every certificate is linked with the smallest one that shares a key with it, so a key of many
    certificates (the shared id of unidentified bodies) gives no more links than it has certificates.
    """
    keyed = _name_key(certificates)
    held = keyed.where(F.col("person_id").isNotNull()).select("cert_id", F.concat(F.lit("p:"), F.col("person_id").cast("string")).alias("key")).unionByName(
        keyed.where(F.col("name_key").isNotNull()).select("cert_id", F.concat(F.lit("n:"), F.col("name_key")).alias("key"))
    )
    first = held.groupBy("key").agg(F.min("cert_id").alias("a"), F.max("cert_id").alias("last")).where("a < last").select("key", "a")
    labels = components(held.join(first, "key").where("cert_id <> a").select("a", F.col("cert_id").alias("b")))
    linked = labels.join(labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")), "label")
    return (
        certificates.select("cert_id")
        .join(linked.withColumnRenamed("id", "cert_id"), "cert_id", "left")
        .select("cert_id", F.coalesce("label", "cert_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))
    )
