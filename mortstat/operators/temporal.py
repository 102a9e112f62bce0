"""Time-valid lookups: the address and the clinic of a person on the day of death.

Both are equi-joins on person_id with a range condition as a residual, so Spark
plans them as sort-merge or broadcast hash joins, never as nested loops. The
per-certificate choice is an aggregation (``max`` over a struct ordered by the
begin date), which combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortstat.functions.codes import blank_to_null, norm_name

REGISTERED, ACTUAL = 0, 1
# Attachment purposes that make a clinic the person's clinic of attachment.
ATTACHMENT_PURPOSES = (100961856, 100961855, 113772191)
GRACE_DAYS = 5


def _as_of_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return F.to_date(as_of)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.to_date(F.lit(as_of))


def valid_addresses(certificates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Address rows valid on the day of death, per certificate.

    Valid: the date of begin_at is on or before the date of death (or begin_at
    is null) and the date of end_at is on or after it (or end_at is null).
    """
    c = certificates.where(F.col("person_id").isNotNull() & F.col("died_at").isNotNull()).select(
        "cert_id", "person_id", F.to_date("died_at").alias("death_day")
    )
    a = addresses.select("person_id", "is_actual", "begin_at", "end_at", "short_text", "full_text")
    cond = (
        (c.person_id == a.person_id)
        & (a.begin_at.isNull() | (F.to_date(a.begin_at) <= c.death_day))
        & (a.end_at.isNull() | (F.to_date(a.end_at) >= c.death_day))
    )
    return c.join(a, cond, "inner").select(
        c.cert_id, a.is_actual, a.begin_at,
        F.when(a.is_actual == REGISTERED, a.short_text).otherwise(a.full_text).alias("text"),
    )


def asof_address(certificates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Registered and actual address valid at death; exactly one row per certificate.

    Among several valid rows of a kind, the one with the latest begin_at wins
    (null begins count as earliest); remaining ties go to the greatest text.
    Registered addresses show the short text, actual ones the full text.
    """
    valid = valid_addresses(certificates, addresses)
    best = valid.groupBy("cert_id").agg(
        F.max(F.when(F.col("is_actual") == REGISTERED, F.struct("begin_at", "text"))).alias("reg"),
        F.max(F.when(F.col("is_actual") == ACTUAL, F.struct("begin_at", "text"))).alias("act"),
        F.count(F.when(F.col("is_actual") == REGISTERED, 1)).alias("n_registered_valid"),
        F.count(F.when(F.col("is_actual") == ACTUAL, 1)).alias("n_actual_valid"),
    )
    return certificates.select("cert_id").join(best, "cert_id", "left").select(
        "cert_id",
        blank_to_null(F.col("reg.text")).alias("registered_address"),
        blank_to_null(F.col("act.text")).alias("actual_address"),
        F.coalesce("n_registered_valid", F.lit(0)).alias("n_registered_valid"),
        F.coalesce("n_actual_valid", F.lit(0)).alias("n_actual_valid"),
    )


def address_ties(certificates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Certificates with two or more valid addresses of one kind."""
    valid = valid_addresses(certificates, addresses).where(F.col("is_actual").isin(REGISTERED, ACTUAL))
    return (
        valid.groupBy("cert_id", "is_actual")
        .agg(F.count(F.lit(1)).alias("valid"), F.count_distinct(blank_to_null(F.col("text"))).alias("distinct_texts"))
        .where(F.col("valid") >= 2)
    )


def attachment_matches(certificates: DataFrame, registrations: DataFrame, as_of=None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Registrations that make a clinic the person's clinic at death.

    Purpose is an attachment purpose; begin_at is strictly before the moment
    of death; end_at is null or its date lies between the date of death less
    ``grace_days`` and the date of ``as_of``, both inclusive. ``as_of`` is a
    literal, or None to take the ``as_of`` column of ``certificates``.
    """
    c = certificates.where(F.col("person_id").isNotNull() & F.col("died_at").isNotNull())
    as_of_day = _as_of_date(F.col("as_of") if as_of is None else as_of)
    c = c.select("cert_id", "person_id", "died_at", as_of_day.alias("as_of_day"))
    r = registrations.where(F.col("purpose_id").isin(*ATTACHMENT_PURPOSES)).select("person_id", "clinic_name", "begin_at", "end_at")
    end_day = F.to_date(r.end_at)
    cond = (
        (c.person_id == r.person_id)
        & (r.begin_at < c.died_at)
        & (r.end_at.isNull() | ((end_day >= F.date_sub(F.to_date(c.died_at), grace_days)) & (end_day <= c.as_of_day)))
    )
    return c.join(r, cond, "inner").select(c.cert_id, r.clinic_name)


def clinic_at_death(certificates: DataFrame, registrations: DataFrame, as_of, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per certificate and distinct clinic name at death (null is a value).

    ``n_registrations`` counts the matching registrations; a certificate
    without any gets a single row with a null name and count 0.
    """
    matches = attachment_matches(certificates, registrations, as_of, grace_days)
    per_name = matches.groupBy("cert_id", "clinic_name").agg(F.count(F.lit(1)).alias("n_registrations"))
    return certificates.select("cert_id").join(per_name, "cert_id", "left").select(
        "cert_id", "clinic_name", F.coalesce("n_registrations", F.lit(0)).cast("bigint").alias("n_registrations")
    )


def registration_overlaps(registrations: DataFrame) -> DataFrame:
    """Pairs of a person's attachments whose intervals overlap (open ends count as open).

    Attachments are spread over the calendar years they touch, up to the year of the
    person's latest begin, and paired on (person, year), so that a person with many
    attachments is not paired in one task. A pair is kept only in the year in which
    its overlap starts, the later begin, so each pair comes out once. An attachment
    without a begin overlaps nothing.
    """
    r = registrations.where(F.col("purpose_id").isin(*ATTACHMENT_PURPOSES) & F.col("begin_at").isNotNull()).select(
        "reg_id", "person_id", "clinic_name", "begin_at", "end_at"
    )
    latest = r.groupBy("person_id").agg(F.max(F.year("begin_at")).alias("last_year"))
    first = F.year("begin_at")
    last = F.greatest(first, F.least(F.year("end_at"), F.col("last_year")))
    spread = r.join(latest, "person_id").withColumn("year", F.explode(F.sequence(first, last)))
    a, b = spread.alias("a"), spread.alias("b")
    overlap = (
        (F.col("a.person_id") == F.col("b.person_id"))
        & (F.col("a.year") == F.col("b.year"))
        & (F.col("a.year") == F.year(F.greatest(F.col("a.begin_at"), F.col("b.begin_at"))))
        & (F.col("a.reg_id") < F.col("b.reg_id"))
        & (F.col("b.end_at").isNull() | (F.col("a.begin_at") < F.col("b.end_at")))
        & (F.col("a.end_at").isNull() | (F.col("b.begin_at") < F.col("a.end_at")))
    )
    return a.join(b, overlap).select(
        F.col("a.person_id").alias("person_id"),
        F.col("a.reg_id").alias("reg_id_a"),
        F.col("b.reg_id").alias("reg_id_b"),
        F.coalesce(F.col("a.clinic_name") == F.col("b.clinic_name"), F.lit(False)).alias("same_clinic"),
    )


def match_clinic_names(registrations: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility ids for the clinic names typed in attachments.

    Names match when equal after removing outer blanks, collapsing inner ones,
    upper-casing and reading Ё as Е. A name with exactly one candidate
    facility gets its id; none or several give null.
    """
    names = registrations.where(F.col("clinic_name").isNotNull()).groupBy("clinic_name").agg(F.count(F.lit(1)).alias("registrations"))
    fac = facilities.select("facility_id", norm_name(F.col("full_name")).alias("key")).where(F.col("key").isNotNull())
    cand = names.withColumn("key", norm_name(F.col("clinic_name"))).join(fac, "key", "left")
    return cand.groupBy("clinic_name", "registrations").agg(
        F.count("facility_id").alias("candidates"), F.min("facility_id").alias("only_id")
    ).select(
        "clinic_name", "candidates", F.when(F.col("candidates") == 1, F.col("only_id")).alias("facility_id"), "registrations"
    )
