"""Register analytics: cohort counts over time, causes, facilities, clinics.

Every job here is an aggregation over the whole register. Cohort membership
comes from one pass over the cause lines (``cohorts.cohort_members``); counts
are grouped aggregates with map-side partial aggregation, and the fixed
grids that must list empty cells (months, cohorts) are generated from the
catalog and a date sequence, never by cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortstat.functions.codes import icd_category, municipality, working_age_segment
from mortstat.functions.dates import age_band_5y, full_years, onset_minutes, working_age_band
from mortstat.operators.cohorts import (
    HOSPITAL_CATALOG,
    STANDARD_CATALOG,
    WORKING_AGE_CATALOG,
    by_name,
    cohort_members,
    cohort_names,
)
from mortstat.operators.hospital import OUTCOME_DIED, death_facility_per_person, fatal_stays
from mortstat.operators.persons import link_duplicate_persons
from mortstat.operators.temporal import ATTACHMENT_PURPOSES, asof_address, attachment_matches
from mortstat.plans.reports import DEATH_KIND, HOSPITAL_PLACE, PERINATAL_KIND, STANDARD_AS_OF, STANDARD_PERIOD, Period, period_scope
from mortstat.sources.tables import Register

REGISTER_FIRST_MONTH = dt.date(2018, 1, 1)
REGISTER_LAST_MONTH = dt.date(2024, 12, 1)


def _deaths(reg: Register) -> DataFrame:
    """Kind 2 certificates with a known time of death."""
    return reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("died_at").isNotNull())


def _period_deaths(reg: Register, period: Period = STANDARD_PERIOD) -> DataFrame:
    ids = period_scope(reg.certificates, period, STANDARD_AS_OF).select("cert_id")
    return reg.certificates.join(ids, "cert_id", "left_semi")


def _month_grid(spark, names: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Every (cohort, month) of the given months, for listing empty cells."""
    return spark.createDataFrame([(n,) for n in names], "cohort string").select(
        "cohort",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"),
    )


# --- cohorts over time -------------------------------------------------------


def cohort_deaths_monthly(reg: Register) -> DataFrame:
    deaths = _deaths(reg)
    m = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", "person_id", "died_at"), "cert_id")
    return m.groupBy("cohort", F.trunc(F.to_date("died_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("certificates"), F.count_distinct("person_id").alias("persons")
    )


def cohort_deaths_by_facility(reg: Register) -> DataFrame:
    deaths = _deaths(reg)
    names = reg.facilities.select("facility_id", F.col("full_name").alias("facility_name"))
    m = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", "facility_id", "died_at"), "cert_id")
    counts = m.groupBy("cohort", F.year("died_at").alias("year"), "facility_id").agg(F.count(F.lit(1)).alias("certificates"))
    return counts.join(names, "facility_id", "left").select("cohort", "year", "facility_id", "facility_name", "certificates")


def hospital_share_by_cohort(reg: Register) -> DataFrame:
    deaths = _deaths(reg)
    in_hosp = reg.death_details.where(F.col("place") == HOSPITAL_PLACE).select("cert_id").distinct().withColumn("in_hosp", F.lit(1))
    m = (
        cohort_members(deaths, reg.causes)
        .join(deaths.select("cert_id", "died_at"), "cert_id")
        .join(in_hosp, "cert_id", "left")
    )
    return m.groupBy("cohort", F.year("died_at").alias("year")).agg(
        F.count(F.lit(1)).alias("certificates"), F.count("in_hosp").alias("in_hospital")
    ).withColumn("share", F.col("in_hospital") / F.col("certificates"))


def working_age_deaths_by_band(reg: Register, period: Period = STANDARD_PERIOD) -> DataFrame:
    certs = _period_deaths(reg, period)
    years = full_years(F.col("died_at"), F.col("born_at"))
    seg = certs.select("cert_id", working_age_segment(F.col("sex"), years).alias("segment"), working_age_band(years).alias("band")).where(
        F.col("segment").isNotNull()
    )
    m = cohort_members(certs, reg.causes, WORKING_AGE_CATALOG).join(seg, "cert_id")
    return m.groupBy("cohort", "segment", "band").agg(F.count(F.lit(1)).alias("deaths"))


def cohort_overlap_matrix(reg: Register, period: Period = STANDARD_PERIOD) -> DataFrame:
    """Shared members of every cohort pair (a <= b), from each certificate's cohort set.

    A certificate's set is bounded by the catalog size, so the pairs it emits
    are bounded too (at most n(n+1)/2 for n cohorts).
    """
    certs = _period_deaths(reg, period)
    sets = cohort_members(certs, reg.causes).groupBy("cert_id").agg(F.array_sort(F.collect_set("cohort")).alias("cs"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cs",
                    lambda a: F.transform(F.filter("cs", lambda b: b >= a), lambda b: F.struct(a.alias("cohort_a"), b.alias("cohort_b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.cohort_a").alias("cohort_a"), F.col("p.cohort_b").alias("cohort_b")).agg(F.count(F.lit(1)).alias("shared"))


def rolling_cohort_deaths(reg: Register) -> DataFrame:
    deaths = _deaths(reg)
    counts = (
        cohort_members(deaths, reg.causes)
        .join(deaths.select("cert_id", "died_at"), "cert_id")
        .groupBy("cohort", F.trunc(F.to_date("died_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("deaths"))
    )
    grid = _month_grid(reg.spark, cohort_names(STANDARD_CATALOG), REGISTER_FIRST_MONTH, REGISTER_LAST_MONTH)
    w = Window.partitionBy("cohort").orderBy("month").rowsBetween(-11, 0)
    return (
        grid.join(counts, ["cohort", "month"], "left")
        .withColumn("deaths", F.coalesce("deaths", F.lit(0)).cast("bigint"))
        .withColumn("trailing_12", F.sum("deaths").over(w).cast("bigint"))
    )


def cohort_excess_deaths(reg: Register, year: int = 2023, baseline_years: tuple[int, ...] = (2018, 2019)) -> DataFrame:
    deaths = _deaths(reg).where(F.year("died_at").isin(year, *baseline_years))
    m = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", "died_at"), "cert_id")
    counts = m.groupBy("cohort", F.month("died_at").alias("month_of_year")).agg(
        F.count(F.when(F.year("died_at") == year, 1)).alias("deaths_2023"),
        F.count(F.when(F.year("died_at").isin(*baseline_years), 1)).alias("base_total"),
    )
    grid = reg.spark.createDataFrame([(n,) for n in cohort_names(STANDARD_CATALOG)], "cohort string").select(
        "cohort", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year")
    )
    return (
        grid.join(counts, ["cohort", "month_of_year"], "left")
        .select(
            "cohort", "month_of_year",
            F.coalesce("deaths_2023", F.lit(0)).cast("bigint").alias("deaths_2023"),
            (F.coalesce("base_total", F.lit(0)) / F.lit(float(len(baseline_years)))).alias("baseline"),
        )
        .withColumn("excess", F.col("deaths_2023") - F.col("baseline"))
    )


def clinic_working_age_deaths(reg: Register, period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF) -> DataFrame:
    certs = _period_deaths(reg, period)
    years = full_years(F.col("died_at"), F.col("born_at"))
    seg = certs.select("cert_id", working_age_segment(F.col("sex"), years).alias("segment")).where(F.col("segment").isNotNull())
    clinics = attachment_matches(certs, reg.registrations, as_of).where(F.col("clinic_name").isNotNull()).distinct()
    m = cohort_members(certs, reg.causes, WORKING_AGE_CATALOG).join(seg, "cert_id").join(clinics, "cert_id")
    return m.groupBy("clinic_name", "cohort", "segment").agg(F.count_distinct("cert_id").alias("deaths"))


def top_death_hospitals_by_cohort(reg: Register, period: Period = STANDARD_PERIOD, top: int = 5) -> DataFrame:
    certs = _period_deaths(reg, period).join(
        reg.death_details.where(F.col("place") == HOSPITAL_PLACE).select("cert_id"), "cert_id", "left_semi"
    )
    hosp = (
        death_facility_per_person(reg.patient_cards, reg.hospital_stays, reg.facilities)
        .where(F.col("death_facility_name").isNotNull())
        .join(certs.select("cert_id", "person_id"), "person_id")
        .select("cert_id", "death_facility_name")
    )
    counts = cohort_members(certs, reg.causes, HOSPITAL_CATALOG).join(hosp, "cert_id").groupBy("cohort", "death_facility_name").agg(
        F.count_distinct("cert_id").alias("deaths")
    )
    w = Window.partitionBy("cohort").orderBy(F.desc("deaths"), F.asc("death_facility_name"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select("cohort", "rank", "death_facility_name", "deaths")


# --- approximate counts -------------------------------------------------------


def approx_distinct_persons_by_cohort(reg: Register, rsd: float = 0.01) -> DataFrame:
    deaths = _deaths(reg)
    m = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", "person_id", "died_at"), "cert_id")
    return m.groupBy("cohort", F.year("died_at").alias("year")).agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("estimated_persons")
    )


def approx_age_quantiles_by_cohort(reg: Register, accuracy: int = 10000) -> DataFrame:
    certs = reg.certificates.where(F.col("kind") == DEATH_KIND)
    ages = certs.select("cert_id", "sex", full_years(F.col("died_at"), F.col("born_at")).alias("age")).where(
        F.col("age").isNotNull() & F.col("sex").isin(0, 1)
    )
    m = cohort_members(certs, reg.causes).join(ages, "cert_id")
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return m.groupBy("cohort", "sex").agg(F.count(F.lit(1)).alias("deaths"), q.alias("q")).select(
        "cohort", "sex", "deaths", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
    )


def approx_issue_lag_by_facility(reg: Register, accuracy: int = 10000) -> DataFrame:
    lag = F.datediff(F.to_date("issued_at"), F.to_date("died_at"))
    d = _deaths(reg).select("facility_id", F.year("died_at").alias("year"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return d.groupBy("facility_id", "year").agg(F.count(F.lit(1)).alias("certificates"), q.alias("q")).select(
        "facility_id", "year", "certificates", F.col("q")[0].cast("double").alias("median_lag"), F.col("q")[1].cast("double").alias("p90_lag")
    )


# --- causes --------------------------------------------------------------------


def underlying_category(causes: DataFrame) -> DataFrame:
    """(cert_id, underlying): category of the code in the highest chain slot 1-4.

    Codes are trimmed and upper-cased first; among several codes of that slot
    the greatest wins.
    """
    code = F.upper(F.trim(F.col("icd")))
    lines = causes.where(F.col("slot").between(1, 4)).select("cert_id", "slot", code.alias("code")).where(
        F.col("code").isNotNull() & (F.col("code") != "")
    )
    best = lines.groupBy("cert_id").agg(F.max(F.struct("slot", "code")).alias("b"))
    return best.select("cert_id", F.substring(F.col("b.code"), 1, 3).alias("underlying"))


def top_underlying_causes(reg: Register, top: int = 10) -> DataFrame:
    deaths = _deaths(reg)
    u = underlying_category(reg.causes.join(deaths.select("cert_id"), "cert_id", "left_semi"))
    counts = u.join(deaths.select("cert_id", F.year("died_at").alias("year")), "cert_id").groupBy("year", F.col("underlying").alias("category")).agg(
        F.count(F.lit(1)).alias("certificates")
    )
    w = Window.partitionBy("year").orderBy(F.desc("certificates"), F.asc("category"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select("year", "rank", "category", "certificates")


def ill_defined_underlying_by_facility(reg: Register) -> DataFrame:
    """Per certifying facility and year: deaths whose underlying cause is ill-defined.

    Ill-defined means an underlying category of ICD-10 chapter XVIII
    (symptoms, signs and abnormal findings, R00-R99), the usual measure of how
    well a facility certifies causes of death. A null facility is one group.
    ``ill_defined_share`` is over all of the group's certificates.
    """
    deaths = _deaths(reg).select("cert_id", "facility_id", F.year("died_at").alias("year"))
    u = underlying_category(reg.causes.join(deaths.select("cert_id"), "cert_id", "left_semi"))
    ill = F.col("underlying").between("R00", "R99") & (F.length("underlying") == 3)
    return (
        deaths.join(u, "cert_id", "left")
        .groupBy("facility_id", "year")
        .agg(
            F.count(F.lit(1)).alias("certificates"),
            F.count("underlying").alias("with_underlying"),
            F.count(F.when(ill, 1)).alias("ill_defined"),
        )
        .withColumn("ill_defined_share", F.col("ill_defined") / F.col("certificates"))
    )


def cause_chain_timing(reg: Register) -> DataFrame:
    """Certificates whose onset periods do not lengthen down the causal chain.

    On a certificate, each cause in slots 1-4 is due to the one below it, so
    its time from onset to death should not exceed that of the causes below.
    Periods are read as minutes (``onset_minutes``); a slot with several lines
    takes the longest. One row per kind 2 certificate with at least two chain
    slots of known onset; ``first_bad_slot`` is the first slot whose onset is
    longer than that of the next slot below it with a known onset.
    """
    deaths = _deaths(reg).select("cert_id")
    lines = reg.causes.where(F.col("slot").between(1, 4)).join(deaths, "cert_id", "left_semi").select(
        "cert_id", "slot", onset_minutes(F.col("period")).alias("m")
    )
    onset = [F.col(f"onset_{n}") for n in range(1, 5)]
    per_cert = lines.groupBy("cert_id").agg(*[F.max(F.when(F.col("slot") == n, F.col("m"))).alias(f"onset_{n}") for n in range(1, 5)])
    bad = []
    for i in range(3):
        below = F.coalesce(*onset[i + 1:])
        bad.append(onset[i].isNotNull() & below.isNotNull() & (onset[i] > below))
    known = sum(o.isNotNull().cast("int") for o in onset)
    first_bad = F.coalesce(*[F.when(b, F.lit(i + 1)) for i, b in enumerate(bad)])
    return per_cert.select(
        "cert_id", *onset, known.alias("slots_with_onset"), first_bad.isNotNull().alias("inconsistent"), first_bad.alias("first_bad_slot")
    ).where(F.col("slots_with_onset") >= 2)


def cohort_deaths_by_municipality(reg: Register) -> DataFrame:
    """Deaths per cohort, year and municipality of the actual residence at death.

    The residence is the actual (full-text) address valid on the day of death
    (``asof_address``); its municipality is the town or rural district named in
    it. Certificates without such an address count under a null municipality.
    """
    deaths = _deaths(reg)
    members = cohort_members(deaths, reg.causes).distinct()
    places = asof_address(deaths, reg.addresses).select("cert_id", municipality(F.col("actual_address")).alias("municipality"))
    return (
        members.join(deaths.select("cert_id", F.year("died_at").alias("year")), "cert_id")
        .join(places, "cert_id", "left")
        .groupBy("cohort", "year", "municipality")
        .agg(F.count(F.lit(1)).alias("deaths"))
    )


def cause_change_on_replacement(reg: Register) -> DataFrame:
    """Whether the last certificate of a deceased person names another underlying cause than the first.

    Certificates are grouped by person as ``link_duplicate_persons`` links them
    (shared person id, or same name and birth date); unidentified bodies, with neither name nor birth,
    share one person id and are left out. For each group of two or
    more, the first-issued and the last-issued certificate are compared
    (issue time, unknown times last, then cert_id), with the underlying
    category of each. Each group is one aggregation row, so even a very large
    group combines map-side.
    """
    identified = reg.certificates.where(F.col("surname").isNotNull() | F.col("born_at").isNotNull())
    groups = link_duplicate_persons(identified).where(F.col("group_size") >= 2)
    u = underlying_category(reg.causes)
    rows = identified.select("cert_id", "issued_at").join(groups, "cert_id").join(u, "cert_id", "left")
    first_key = F.struct(F.col("issued_at").isNull().alias("k"), F.col("issued_at").alias("t"), F.col("cert_id").alias("id"), "underlying")
    last_key = F.struct(F.col("issued_at").isNotNull().alias("k"), F.col("issued_at").alias("t"), F.col("cert_id").alias("id"), "underlying")
    per_group = rows.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("certificates"), F.min(first_key).alias("f"), F.max(last_key).alias("l")
    )
    return per_group.select(
        "group_id",
        "certificates",
        F.col("f.id").alias("first_cert_id"),
        F.col("l.id").alias("last_cert_id"),
        F.col("f.underlying").alias("first_underlying"),
        F.col("l.underlying").alias("last_underlying"),
        (~F.col("f.underlying").eqNullSafe(F.col("l.underlying"))).alias("underlying_changed"),
    )


def perinatal_cause_profile(reg: Register) -> DataFrame:
    """Underlying causes of perinatal deaths (the register's second journal) per year.

    For kind 3 certificates with a known time of death: certificates per year
    and underlying category (null when no chain code), their share of the
    year, and whether the category is a maternal factor of ICD-10 P00-P04
    (the mother's conditions and complications of pregnancy and delivery).
    """
    perinatal = reg.certificates.where((F.col("kind") == PERINATAL_KIND) & F.col("died_at").isNotNull()).select(
        "cert_id", F.year("died_at").alias("year")
    )
    u = underlying_category(reg.causes.join(perinatal.select("cert_id"), "cert_id", "left_semi"))
    counts = perinatal.join(u, "cert_id", "left").groupBy("year", F.col("underlying").alias("category")).agg(
        F.count(F.lit(1)).alias("certificates")
    )
    per_year = Window.partitionBy("year")
    maternal = F.col("category").between("P00", "P04") & (F.length("category") == 3)
    return counts.select(
        "year",
        "category",
        F.coalesce(maternal, F.lit(False)).alias("maternal_factor"),
        "certificates",
        (F.col("certificates") / F.sum("certificates").over(per_year)).alias("share_of_year"),
    )


def cause_slot_profile(reg: Register) -> DataFrame:
    c = reg.causes.where(F.col("slot").between(1, 5)).select("slot", icd_category(F.col("icd")).alias("category"), "cert_id")
    return c.groupBy("slot", "category").agg(F.count(F.lit(1)).alias("cause_rows"), F.count_distinct("cert_id").alias("certificates"))


def cause_mentions_vs_underlying(reg: Register) -> DataFrame:
    deaths = _deaths(reg).select("cert_id", F.year("died_at").alias("year"))
    causes = reg.causes.join(deaths, "cert_id", "left_semi")
    mentions = (
        causes.where(F.col("slot").between(1, 5))
        .select("cert_id", icd_category(F.col("icd")).alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
        .join(deaths, "cert_id")
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    under = underlying_category(causes).join(deaths, "cert_id").groupBy("year", F.col("underlying").alias("category")).agg(
        F.count(F.lit(1)).alias("underlying")
    )
    return (
        mentions.join(under, ["year", "category"], "left")
        .withColumn("underlying", F.coalesce("underlying", F.lit(0)).cast("bigint"))
        .withColumn("ratio", F.when(F.col("underlying") > 0, F.col("mentions") / F.col("underlying")))
        .select("year", "category", "mentions", "underlying", "ratio")
    )


def cause_chain_pairs(reg: Register) -> DataFrame:
    deaths = reg.certificates.where(F.col("kind") == DEATH_KIND)
    causes = reg.causes.join(deaths.select("cert_id"), "cert_id", "left_semi")
    code = F.upper(F.trim(F.col("icd")))
    immediate = (
        causes.where(F.col("slot") == 1)
        .select("cert_id", code.alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("cert_id")
        .agg(F.max(F.substring("code", 1, 3)).alias("immediate"))
    )
    pairs = immediate.join(underlying_category(causes), "cert_id").groupBy("immediate", "underlying").agg(F.count(F.lit(1)).alias("certificates"))
    w = Window.partitionBy("underlying")
    return pairs.withColumn("share_of_underlying", F.col("certificates") / F.sum("certificates").over(w))


def slot_conflicts(reg: Register) -> DataFrame:
    triples = reg.causes.where(F.col("slot").between(1, 4)).select("cert_id", "slot", "disease", "period", "icd").distinct()
    return triples.groupBy("cert_id", "slot").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)


# --- certificates ----------------------------------------------------------------


def late_certificates_by_month(reg: Register) -> DataFrame:
    d = reg.certificates.where(F.col("kind") == DEATH_KIND).select(F.trunc(F.to_date("died_at"), "month").alias("month"), "issued_at")
    counts = d.groupBy("month").agg(
        F.count(F.lit(1)).alias("certificates"),
        F.count(F.when(F.to_date("issued_at") >= F.add_months("month", 1), 1)).alias("late"),
    )
    grid = reg.spark.range(1).select(
        F.explode(F.sequence(F.lit(REGISTER_FIRST_MONTH), F.lit(REGISTER_LAST_MONTH), F.expr("interval 1 month"))).alias("month")
    )
    return grid.join(counts, "month", "left").select(
        "month",
        F.coalesce("certificates", F.lit(0)).cast("bigint").alias("certificates"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    ).withColumn("late_share", F.when(F.col("certificates") > 0, F.col("late") / F.col("certificates")))


def deaths_by_age_sex(reg: Register) -> DataFrame:
    d = _deaths(reg).select(
        F.year("died_at").alias("year"),
        F.when(F.col("sex").isin(0, 1), F.col("sex")).alias("sex"),
        age_band_5y(full_years(F.col("died_at"), F.col("born_at"))).alias("band"),
        "person_id",
    )
    return d.groupBy("year", "sex", "band").agg(F.count(F.lit(1)).alias("deaths"), F.count_distinct("person_id").alias("persons"))


def perinatal_deaths_by_facility(reg: Register) -> DataFrame:
    d = reg.certificates.where((F.col("kind") == PERINATAL_KIND) & F.col("died_at").isNotNull())
    counts = d.groupBy("facility_id", F.year("died_at").alias("year")).agg(
        F.count(F.lit(1)).alias("deaths"), F.count_distinct("person_id").alias("persons")
    )
    names = reg.facilities.select("facility_id", F.col("full_name").alias("facility_name"))
    return counts.join(names, "facility_id", "left").select("facility_id", "year", "facility_name", "deaths", "persons")


# --- hospitals ---------------------------------------------------------------------


def hospital_mortality_rate(reg: Register) -> DataFrame:
    s = reg.hospital_stays.where(F.col("discharged_at").isNotNull())
    counts = s.groupBy("facility_id", F.year("discharged_at").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"), F.count(F.when(F.col("outcome_id") == OUTCOME_DIED, 1)).alias("fatal")
    )
    names = reg.facilities.select("facility_id", F.col("full_name").alias("facility_name"))
    return counts.join(names, "facility_id", "left").select(
        "facility_id", "year", "facility_name", "stays", "fatal", (F.col("fatal") / F.col("stays")).alias("rate")
    )


def death_within_30_days_of_discharge(reg: Register, window_hours: int = 720) -> DataFrame:
    s = reg.hospital_stays.where(
        F.col("discharged_at").isNotNull() & (F.col("outcome_id").isNull() | (F.col("outcome_id") != OUTCOME_DIED))
    ).select("stay_id", "card_id", "facility_id", "discharged_at")
    cards = reg.patient_cards.where(F.col("person_id").isNotNull()).select("card_id", "person_id")
    with_person = s.join(cards, "card_id", "left")
    deaths = reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("person_id").isNotNull() & F.col("died_at").isNotNull()).select(
        "person_id", "died_at"
    )
    a, d = with_person.alias("a"), deaths.alias("d")
    died_soon = a.join(
        d,
        (F.col("a.person_id") == F.col("d.person_id"))
        & (F.col("d.died_at") > F.col("a.discharged_at"))
        & (F.col("d.died_at") <= F.col("a.discharged_at") + F.expr(f"interval {window_hours} hours")),
        "left_semi",
    ).select("stay_id").withColumn("died", F.lit(1))
    return (
        with_person.join(died_soon, "stay_id", "left")
        .groupBy("facility_id", F.year("discharged_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("discharges"), F.count("died").alias("deaths_30"))
        .withColumn("rate", F.col("deaths_30") / F.col("discharges"))
    )


def fatal_stay_without_certificate(reg: Register) -> DataFrame:
    stays = reg.hospital_stays.where(F.col("outcome_id") == OUTCOME_DIED).select("stay_id", "card_id", "facility_id", "discharged_at")
    cards = reg.patient_cards.select("card_id", "person_id")
    certified = reg.certificates.where(F.col("person_id").isNotNull()).select("person_id").distinct().withColumn("certified", F.lit(True))
    return (
        stays.join(cards, "card_id", "left")
        .join(certified, "person_id", "left")
        .where(F.col("certified").isNull())
        .select("stay_id", "card_id", "person_id", "facility_id", "discharged_at")
    )


def death_facility_mismatch(reg: Register, period: Period = STANDARD_PERIOD) -> DataFrame:
    certs = _period_deaths(reg, period).join(
        reg.death_details.where(F.col("place") == HOSPITAL_PLACE).select("cert_id"), "cert_id", "left_semi"
    ).select("cert_id", "person_id", "facility_id")
    per_fac = fatal_stays(reg.patient_cards, reg.hospital_stays).groupBy("person_id", "facility_id").agg(F.count(F.lit(1)).alias("n"))
    per_person = per_fac.groupBy("person_id").agg(F.sum("n").alias("fatal_stays"))
    matched = per_fac.select("person_id", "facility_id").withColumn("matches", F.lit(True))
    out = certs.join(per_person, "person_id", "left").join(matched, ["person_id", "facility_id"], "left").select(
        "cert_id", "facility_id",
        F.coalesce("fatal_stays", F.lit(0)).cast("bigint").alias("fatal_stays"),
        F.coalesce("matches", F.lit(False)).alias("issuer_matches"),
    )
    return out.withColumn(
        "problem",
        F.when(F.col("fatal_stays") == 0, F.lit("no_fatal_stay")).when(~F.col("issuer_matches"), F.lit("other_hospital")),
    )


# --- clinics -------------------------------------------------------------------------


def clinic_mortality_rate(reg: Register, years: tuple[int, ...] = tuple(range(2019, 2025))) -> DataFrame:
    r = reg.registrations.where(F.col("purpose_id").isin(*ATTACHMENT_PURPOSES) & F.col("clinic_name").isNotNull()).select(
        "person_id", "clinic_name", "begin_at", "end_at"
    )
    day = F.make_date(F.col("year"), F.lit(7), F.lit(1))
    attached = (
        r.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
        .where((F.to_date("begin_at") <= day) & (F.col("end_at").isNull() | (F.to_date("end_at") > day)))
        .select("clinic_name", "year", "person_id")
        .distinct()
    )
    died = (
        reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("person_id").isNotNull() & F.col("died_at").isNotNull())
        .select("person_id", F.year("died_at").alias("year"))
        .distinct()
        .withColumn("died", F.lit(1))
    )
    return (
        attached.join(died, ["person_id", "year"], "left")
        .groupBy("clinic_name", "year")
        .agg(F.count(F.lit(1)).alias("attached"), F.count("died").alias("deaths"))
        .withColumn("rate_per_1000", F.lit(1000.0) * F.col("deaths") / F.col("attached"))
    )


def unattached_deaths(reg: Register, period: Period = STANDARD_PERIOD, as_of=STANDARD_AS_OF) -> DataFrame:
    certs = _period_deaths(reg, period)
    matched = attachment_matches(certs, reg.registrations, as_of).select("cert_id")
    return certs.join(matched, "cert_id", "left_anti").select("cert_id", "person_id", "facility_id", "died_at")
