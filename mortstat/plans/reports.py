"""Mortality line lists by cause cohort.

A line list shows, for each certificate of a cohort, its header (facility,
number, dates, status, sex, age, names, place of death), its cause chain
spread into five slots, the addresses and clinic valid at death and, for the
cardiac hospital cohorts, the hospital where inpatient records show the death.

All cohorts of a batch are computed in one plan:

1. certificates of the period and kind; cause lines of those certificates only;
2. cohort memberships from one pass over those lines (see ``cohorts``);
3. per-certificate pieces, each aggregated to the certificate before any join:
   slot cells, header, addresses at death, clinics at death, hospitals of
   death, places of death, working-age segment;
4. memberships joined to the pieces on cert_id, the family filters applied
   (hospital: a place-of-death row '3'; working age: a sex/age segment);
5. rows grouped as the register's reports group them.

Grouping follows the register: certificates that agree on every displayed
value (and on the raw issue, birth and death timestamps) form one row, and a
certificate with several clinics or hospitals of death yields one row per
value. Row counts are therefore not death counts. ``corrected=True`` instead
gives one row per certificate, with the greatest of multi-valued columns.

A scope may also cover several runs at once (``runs``): each run has its own
period and as_of, and every result row carries its ``run_id``. That lets one
plan answer many report requests without a loop of jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortstat.functions.codes import blank_to_null, sex_code, working_age_segment
from mortstat.functions.dates import display_date, full_years
from mortstat.operators.cohorts import (
    HOSPITAL,
    HOSPITAL_CATALOG,
    STANDARD_CATALOG,
    WORKING_AGE,
    WORKING_AGE_CATALOG,
    Cohort,
    classify,
    corrected_catalog,
    outer_row,
)
from mortstat.operators.hospital import death_facility_per_person
from mortstat.operators.pivot import pivot_causes
from mortstat.operators.temporal import ATTACHMENT_PURPOSES, GRACE_DAYS, asof_address
from mortstat.schemas import COMMON_COLUMNS, EXTENDED_COLUMNS, PIVOT_COLUMNS
from mortstat.sources.tables import Register

DEATH_KIND = 2
PERINATAL_KIND = 3
HOSPITAL_PLACE = "3"
SEGMENTS = ("men", "women")
# Dates that a period can apply to: columns of the certificates.
BY_DEATH, BY_ISSUE = "died_at", "issued_at"

# Family modes: which certificates of a cohort are listed and how place shows.
MODE_HOSPITAL = "hospital"  # a death_details row with place exactly '3'
MODE_WORKING_AGE = "working_age"  # a men or women segment, any place
MODE_ALL = "all"  # every certificate, any place
STANDARD_MODES = {HOSPITAL: MODE_HOSPITAL, WORKING_AGE: MODE_WORKING_AGE}


@dataclass(frozen=True)
class Period:
    """Whole days, both ends inclusive."""

    start: dt.date
    finish: dt.date

    @property
    def empty(self) -> bool:
        return self.start > self.finish


STANDARD_PERIOD = Period(dt.date(2023, 1, 1), dt.date(2023, 12, 31))
STANDARD_AS_OF = dt.datetime(2025, 8, 15, 12, 0)


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def period_certificates(certificates: DataFrame, period: Period, kind: int = DEATH_KIND, by: str = BY_DEATH) -> DataFrame:
    """Certificates of ``kind`` whose death, or issue with ``by=BY_ISSUE``, falls in ``period``, all columns.

    The period is a half-open timestamp range on that column, so it reaches the
    Parquet scan as a pushed-down filter (and prunes row groups and files
    laid out by that date).
    """
    start = dt.datetime.combine(period.start, dt.time())
    end = dt.datetime.combine(period.finish + dt.timedelta(days=1), dt.time())
    return certificates.where((F.col("kind") == kind) & (F.col(by) >= _ts(start)) & (F.col(by) < _ts(end)))


def period_scope(certificates: DataFrame, period: Period, as_of, kind: int = DEATH_KIND, by: str = BY_DEATH) -> DataFrame:
    """Certificates of one run: (run_id 0, cert_id, as_of)."""
    return period_certificates(certificates, period, kind, by).select(
        F.lit(0).cast("bigint").alias("run_id"), "cert_id", _ts(as_of).alias("as_of")
    )


def runs_scope(certificates: DataFrame, runs: DataFrame, kind: int = DEATH_KIND) -> DataFrame:
    """Certificates of many runs: (run_id, cert_id, as_of).

    ``runs`` has run_id, start_date, finish_date and as_of. Periods are
    expanded into the months they touch and equi-joined on the month of death,
    a bucketed range join; the exact day bounds are a residual filter. Empty
    periods select nothing.
    """
    months = runs.where(F.col("start_date") <= F.col("finish_date")).select(
        "run_id", "start_date", "finish_date", "as_of",
        F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("finish_date", "month"), F.expr("interval 1 month"))).alias("month"),
    )
    c = certificates.where((F.col("kind") == kind) & F.col("died_at").isNotNull()).select(
        "cert_id", F.to_date("died_at").alias("death_day")
    ).withColumn("month", F.trunc("death_day", "month"))
    return c.join(months, "month", "inner").where(
        F.col("death_day").between(F.col("start_date"), F.col("finish_date"))
    ).select("run_id", "cert_id", "as_of")


def _header(certificates: DataFrame, facilities: DataFrame) -> DataFrame:
    names = facilities.select("facility_id", blank_to_null(F.col("full_name")).alias("facility_name"))
    return certificates.join(names, "facility_id", "left").select(
        "cert_id",
        "facility_name",
        blank_to_null(F.col("cert_number")).alias("cert_number"),
        blank_to_null(F.col("status")).alias("status"),
        sex_code(F.col("sex")).alias("sex_code"),
        blank_to_null(F.col("surname")).alias("surname"),
        blank_to_null(F.col("first_name")).alias("first_name"),
        blank_to_null(F.col("patronymic")).alias("patronymic"),
        "issued_at", "born_at", "died_at",
        F.col("stored_age").alias("age"),
        working_age_segment(F.col("sex"), full_years(F.col("died_at"), F.col("born_at"))).alias("age_segment"),
    )


def _clinic_candidates(certificates: DataFrame, registrations: DataFrame, grace_days: int) -> DataFrame:
    """Attachment matches at death, before the as_of bound: (cert_id, clinic_name, end_day)."""
    c = certificates.where(F.col("person_id").isNotNull() & F.col("died_at").isNotNull()).select("cert_id", "person_id", "died_at")
    r = registrations.where(F.col("purpose_id").isin(*ATTACHMENT_PURPOSES)).select("person_id", "clinic_name", "begin_at", "end_at")
    end_day = F.to_date(r.end_at)
    cond = (
        (c.person_id == r.person_id)
        & (r.begin_at < c.died_at)
        & (r.end_at.isNull() | (end_day >= F.date_sub(F.to_date(c.died_at), grace_days)))
    )
    return c.join(r, cond, "inner").select(c.cert_id, blank_to_null(r.clinic_name).alias("clinic_name"), end_day.alias("end_day")).distinct()


def _memberships(causes: DataFrame, catalog: tuple[Cohort, ...]) -> tuple[DataFrame, DataFrame]:
    members = classify(causes, catalog)
    keep_outer = outer_row(catalog, F.col("icd")) if any(c.has_outer_terms for c in catalog) else None
    cells = pivot_causes(causes, keep_outer)
    return members, cells


def _pick_cells(has_outer: bool) -> list[Column]:
    if not has_outer:
        return [F.col(c) for c in PIVOT_COLUMNS]
    return [F.when(F.col("only_outer"), F.col(f"{c}_outer")).otherwise(F.col(c)).alias(c) for c in PIVOT_COLUMNS]


def line_list_rows(
    reg: Register,
    catalog: tuple[Cohort, ...],
    modes: dict[str, str],
    scope: DataFrame,
    *,
    corrected: bool = False,
    grace_days: int = GRACE_DAYS,
    certificates: DataFrame | None = None,
) -> DataFrame:
    """Line-list rows of every cohort of ``catalog`` over ``scope``.

    ``modes`` maps each family of the catalog to its mode. The result has
    run_id, family, cohort, segment, the 30 common columns and
    death_facility_name (null outside extended cohorts), with raw timestamps
    already formatted.

    ``certificates``, when given, are the register's certificates already cut
    to the scope (or to a superset of it), such as ``period_certificates``:
    every per-certificate piece then reads them with the cut pushed into the
    scan, instead of semi-joining the whole table to the scope.
    """
    if corrected:
        catalog = corrected_catalog(catalog)
    has_outer = any(c.has_outer_terms for c in catalog)
    extended = sorted({c.name for c in catalog if c.extended})
    families = {c.family for c in catalog}
    unknown = families - set(modes)
    if unknown:
        raise ValueError(f"no mode for families {sorted(unknown)}")

    if certificates is not None:
        certs = certificates
        ids = certs.select("cert_id")
    else:
        ids = scope.select("cert_id").distinct()
        certs = reg.certificates.join(ids, "cert_id", "left_semi")
    causes = reg.causes.join(ids, "cert_id", "left_semi")
    members, cells = _memberships(causes, catalog)

    # Places of death per certificate: each distinct value, flagged when it is
    # the hospital code exactly. Hospital-mode members keep only that row;
    # other members keep every value (null when the certificate has none).
    details = reg.death_details.join(ids, "cert_id", "left_semi")
    places = details.select(
        "cert_id", blank_to_null(F.col("place")).alias("place"), (F.col("place") == HOSPITAL_PLACE).alias("is_hospital")
    ).distinct()

    header = _header(certs, reg.facilities)
    mode_of = F.create_map(*[x for fam, m in sorted(modes.items()) if fam in families for x in (F.lit(fam), F.lit(m))])
    m = members.withColumn("mode", mode_of[F.col("family")])
    rows = (
        m.join(places, "cert_id", "left")
        .where((F.col("mode") != MODE_HOSPITAL) | F.coalesce(F.col("is_hospital"), F.lit(False)))
        .drop("is_hospital")
        .join(header, "cert_id", "inner")
    )
    rows = rows.where((F.col("mode") != MODE_WORKING_AGE) | F.col("age_segment").isNotNull()).withColumn(
        "segment", F.when(F.col("mode") == MODE_WORKING_AGE, F.col("age_segment"))
    )

    rows = rows.join(scope, "cert_id", "inner").join(cells, "cert_id", "left")
    if has_outer:
        plain = [c for c in rows.columns if c not in PIVOT_COLUMNS and not c.endswith("_outer")]
        rows = rows.select(*plain, *_pick_cells(True))
    rows = rows.join(asof_address(certs, reg.addresses).select("cert_id", "registered_address", "actual_address"), "cert_id", "left")

    clinics = _clinic_candidates(certs, reg.registrations, grace_days).alias("k")
    r = rows.alias("r")
    rows = r.join(
        clinics,
        (F.col("r.cert_id") == F.col("k.cert_id"))
        & (F.col("k.end_day").isNull() | (F.col("k.end_day") <= F.to_date(F.col("r.as_of")))),
        "left",
    ).select("r.*", F.col("k.clinic_name").alias("clinic_name"))

    if extended:
        dfac = (
            death_facility_per_person(reg.patient_cards, reg.hospital_stays, reg.facilities)
            .join(certs.select("cert_id", "person_id"), "person_id", "inner")
            .select("cert_id", "death_facility_name")
            .alias("d")
        )
        r = rows.alias("r")
        rows = r.join(
            dfac, (F.col("r.cert_id") == F.col("d.cert_id")) & F.col("r.cohort").isin(*extended), "left"
        ).select("r.*", F.col("d.death_facility_name").alias("death_facility_name"))
    else:
        rows = rows.withColumn("death_facility_name", F.lit(None).cast("string"))

    if corrected:
        keys = ["run_id", "family", "cohort", "segment", "cert_id"]
        single = [c for c in COMMON_COLUMNS if c not in PIVOT_COLUMNS + ["place", "clinic_name"] + _DISPLAY_DATES] + ["issued_at", "born_at", "died_at"]
        agg = [F.first(c).alias(c) for c in single] + [F.max(c).alias(c) for c in PIVOT_COLUMNS + ["place", "clinic_name", "death_facility_name"]]
        grouped = rows.groupBy(*keys).agg(*agg)
    else:
        keys = ["run_id", "family", "cohort", "segment"] + [c for c in COMMON_COLUMNS if c not in PIVOT_COLUMNS + _DISPLAY_DATES] + [
            "issued_at", "born_at", "died_at", "death_facility_name"
        ]
        grouped = rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in PIVOT_COLUMNS])

    return grouped.withColumn("issue_date", display_date(F.col("issued_at"))).withColumn(
        "birth_date", display_date(F.col("born_at"))
    ).withColumn("death_date", display_date(F.col("died_at")))


_DISPLAY_DATES = ["issue_date", "birth_date", "death_date"]


def hospital_batch(reg: Register, period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF, catalog=HOSPITAL_CATALOG, by: str = BY_DEATH) -> DataFrame:
    """In-hospital deaths per hospital cohort: cohort and the 31 extended columns.

    ``by`` names the date that the period applies to. By issue, a certificate without
    a time of death is listed too, without the addresses and the clinic valid then.
    """
    scope = period_scope(reg.certificates, period, as_of, by=by)
    rows = line_list_rows(reg, catalog, {HOSPITAL: MODE_HOSPITAL}, scope, certificates=period_certificates(reg.certificates, period, by=by))
    return rows.select("cohort", *EXTENDED_COLUMNS)


def working_age_batch(reg: Register, period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF, catalog=WORKING_AGE_CATALOG) -> DataFrame:
    """Working-age men and women per working-age cohort: cohort, segment and 30 columns."""
    scope = period_scope(reg.certificates, period, as_of)
    rows = line_list_rows(reg, catalog, {WORKING_AGE: MODE_WORKING_AGE}, scope, certificates=period_certificates(reg.certificates, period))
    return rows.select("cohort", "segment", *COMMON_COLUMNS)


def corrected_batches(reg: Register, period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF, catalog=STANDARD_CATALOG) -> DataFrame:
    """Both batches with the catalog's slips fixed and one row per certificate."""
    scope = period_scope(reg.certificates, period, as_of)
    rows = line_list_rows(reg, catalog, STANDARD_MODES, scope, corrected=True, certificates=period_certificates(reg.certificates, period))
    return rows.select("family", "cohort", "segment", "cert_id", *EXTENDED_COLUMNS)


def custom_catalog_report(reg: Register, catalog: tuple[Cohort, ...], period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF, mode: str = MODE_ALL) -> DataFrame:
    """The common line list for a caller's catalog, every family in one mode."""
    scope = period_scope(reg.certificates, period, as_of)
    modes = {c.family: mode for c in catalog}
    rows = line_list_rows(reg, catalog, modes, scope, certificates=period_certificates(reg.certificates, period))
    return rows.select("cohort", *COMMON_COLUMNS)
