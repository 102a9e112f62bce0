"""Hospital and clinic histories of the deceased, matched to their certificates.

Stays and attachments belong to persons, certificates to deaths. Each job joins them on
the person with the dates as a further condition and then aggregates to one row per
certificate or stay, so the shared id of unidentified bodies multiplies no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortstat.functions.codes import blank_to_null
from mortstat.operators.hospital import OUTCOME_DIED, death_facility_per_person
from mortstat.operators.persons import link_duplicate_persons
from mortstat.operators.temporal import attachment_matches
from mortstat.plans.analytics import underlying_category
from mortstat.plans.reports import DEATH_KIND, STANDARD_AS_OF, STANDARD_PERIOD, Period, period_certificates
from mortstat.schemas import REGISTRATIONS
from mortstat.sources.tables import Register

FINAL_STAGE = 2  # stage of a stay's final diagnosis


def _stays_of_persons(reg: Register) -> DataFrame:
    cards = reg.patient_cards.where(F.col("person_id").isNotNull()).select("card_id", "person_id")
    return reg.hospital_stays.join(cards, "card_id")


def hospital_days_before_death(reg: Register, period: Period = STANDARD_PERIOD, days: int = 365) -> DataFrame:
    """Stays and days in hospital during the last ``days`` days of life, per death of ``period``.

    Days that several stays cover count once. A stay without a discharge lasts until the
    death if it ended in one, else one day.
    """
    deaths = period_certificates(reg.certificates, period).select("cert_id", "person_id", F.to_date("died_at").alias("death_day"))
    open_end = F.when(F.col("outcome_id") == OUTCOME_DIED, F.col("death_day")).otherwise(F.to_date("admitted_at"))
    spans = (
        _stays_of_persons(reg)
        .join(deaths, "person_id")
        .select(
            "cert_id", "stay_id", "facility_id", "admitted_at",
            F.greatest(F.to_date("admitted_at"), F.date_sub("death_day", days - 1)).alias("first"),
            F.least(F.coalesce(F.to_date("discharged_at"), open_end), F.col("death_day")).alias("last"),
            F.coalesce(F.to_date("discharged_at"), open_end).alias("until"),
        )
        .where((F.col("first") <= F.col("last")) & (F.to_date("admitted_at") <= F.col("until")))
    )
    earlier = Window.partitionBy("cert_id").orderBy("first", "last", "stay_id").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest(F.col("first"), F.date_add(F.max("last").over(earlier), 1))
    per_death = (
        spans.withColumn("new_days", F.greatest(F.lit(0), F.datediff("last", begin) + 1))
        .groupBy("cert_id")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("new_days").alias("hospital_days"), F.max(F.struct("admitted_at", "stay_id", "facility_id")).alias("latest"))
    )
    return deaths.join(per_death, "cert_id", "left").select(
        "cert_id", "person_id", F.coalesce("stays", F.lit(0)).alias("stays"), F.coalesce("hospital_days", F.lit(0)).alias("hospital_days"),
        F.col("latest.facility_id").alias("last_facility_id"),
    )


def final_diagnosis_vs_certificate(reg: Register) -> DataFrame:
    """Final diagnosis of each fatal stay against the underlying cause on the certificate of that death.

    The certificate is one of the stay's person with a death between admission and discharge, the greatest cert_id of several.
    """
    deaths = reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("died_at").isNotNull()).select("cert_id", "person_id", F.to_date("died_at").alias("death_day"))
    during = (F.col("death_day") >= F.to_date("admitted_at")) & (F.col("discharged_at").isNull() | (F.col("death_day") <= F.to_date("discharged_at")))
    matched = (
        _stays_of_persons(reg)
        .where(F.col("outcome_id") == OUTCOME_DIED)
        .join(deaths, "person_id")
        .where(during)
        .groupBy("stay_id", "facility_id")
        .agg(F.max("cert_id").alias("cert_id"))
    )
    code = F.upper(F.trim("icd"))
    final = (
        reg.stay_diagnoses.where((F.col("stage") == FINAL_STAGE) & (code != ""))
        .groupBy("stay_id")
        .agg(F.max(F.struct("diag_id", F.substring(code, 1, 3).alias("category"))).alias("d"))
        .select("stay_id", F.col("d.category").alias("final_category"))
    )
    underlying = underlying_category(reg.causes).withColumnRenamed("underlying", "underlying_category")
    a, b = F.col("final_category"), F.col("underlying_category")
    agreement = F.when(a == b, "same").when(F.left(a, F.lit(1)) == F.left(b, F.lit(1)), "same_letter").when(a != b, "different")
    joined = matched.join(final, "stay_id", "left").join(underlying, "cert_id", "left")
    return joined.select("stay_id", "cert_id", "facility_id", "final_category", "underlying_category", agreement.alias("agreement"))


def person_history_across_duplicates(reg: Register, as_of=STANDARD_AS_OF) -> DataFrame:
    """Clinic and hospital of death of every certificate, looked up over all records of its person.

    Certificates are grouped as ``link_duplicate_persons`` links them, and each looks at the attachments and
    fatal stays of all persons of its group. ``*_recovered`` tells that its own person alone has no such name.
    """
    certificates = reg.certificates.select("cert_id", "person_id", "died_at")
    groups = link_duplicate_persons(reg.certificates).select("cert_id", "group_id")
    grouped = certificates.join(groups, "cert_id").checkpoint()
    persons = grouped.where("person_id is not null").select("group_id", "person_id").distinct().checkpoint()
    count = persons.groupBy("group_id").agg(F.count(F.lit(1)).alias("persons"))

    # Attachments and stays change hands from the person to the group, so that a certificate meets
    # them once, however many records its person has.
    clinics = reg.registrations.join(persons, "person_id").withColumnRenamed("person_id", "owner").withColumnRenamed("group_id", "person_id")
    name = blank_to_null(F.col("clinic_name"))
    of_group = attachment_matches(grouped.drop("person_id").withColumnRenamed("group_id", "person_id"), clinics, as_of).groupBy("cert_id").agg(F.max(name).alias("clinic_name"))
    of_person = attachment_matches(certificates, reg.registrations, as_of).groupBy("cert_id").agg(F.max(name).alias("own_clinic"))

    hospitals = death_facility_per_person(reg.patient_cards, reg.hospital_stays, reg.facilities).groupBy("person_id").agg(F.max("death_facility_name").alias("own_hospital"))
    of_all = persons.join(hospitals, "person_id").groupBy("group_id").agg(F.max("own_hospital").alias("death_facility_name"))
    return (
        grouped.join(count, "group_id", "left")
        .join(of_all, "group_id", "left")
        .join(hospitals, "person_id", "left")
        .join(of_group, "cert_id", "left")
        .join(of_person, "cert_id", "left")
        .select(
            "cert_id",
            F.coalesce("persons", F.lit(0)).alias("persons"),
            "clinic_name",
            "death_facility_name",
            (F.col("clinic_name").isNotNull() & F.col("own_clinic").isNull()).alias("clinic_recovered"),
            (F.col("death_facility_name").isNotNull() & F.col("own_hospital").isNull()).alias("hospital_recovered"),
        )
    )


def end_attachments_at_death(reg: Register, as_of=STANDARD_AS_OF) -> DataFrame:
    """Every clinic attachment with what the person's death changes about it.

    Adds died_at, ``action`` and new_end_at. Attachments that run past the date of death are
    closed at the death, and void if they began after it; on all others ``action`` is null.
    The death is that of the person's last issued death certificate. Unidentified bodies
    (neither surname nor birth date) share one person id and end nothing.
    """
    known = F.col("surname").isNotNull() | F.col("born_at").isNotNull()
    past = F.col("died_at") <= F.lit(str(as_of)).cast("timestamp_ntz")
    deaths = (
        reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("person_id").isNotNull() & known & past)
        .groupBy("person_id")
        .agg(F.max(F.struct("issued_at", "cert_id", "died_at")).alias("last"))
        .select("person_id", F.col("last.died_at").alias("died_at"))
    )
    runs_on = F.col("died_at").isNotNull() & (F.col("end_at").isNull() | (F.to_date("end_at") > F.to_date("died_at")))
    action = F.when(runs_on, F.when(F.col("begin_at") >= F.col("died_at"), "void").otherwise("close"))
    marked = reg.registrations.join(deaths, "person_id", "left").withColumn("action", action)
    return marked.withColumn("new_end_at", F.when(F.col("action") == "close", F.col("died_at")))


def corrected_attachments(marked: DataFrame) -> DataFrame:
    """The attachments of ``end_attachments_at_death`` with the new ends and without void ones, to read in place of registrations."""
    end = F.coalesce("new_end_at", "end_at").alias("end_at")
    kept = marked.where(F.col("action").isNull() | (F.col("action") != "void"))
    return kept.select(*[end if c == "end_at" else c for c in REGISTRATIONS.names])


def attachments_past_death(marked: DataFrame, as_of=STANDARD_AS_OF) -> DataFrame:
    """The attachments that a death closes or voids, with the days up to ``as_of`` on which a clinic counted the dead person."""
    as_of_day = F.to_date(F.lit(str(as_of)).cast("timestamp_ntz"))
    first = F.greatest(F.to_date("begin_at"), F.date_add(F.to_date("died_at"), 1))
    excess = F.greatest(F.lit(0), F.datediff(F.least(F.to_date("end_at"), as_of_day), first) + 1)
    return marked.where(F.col("action").isNotNull()).select(
        "reg_id", "person_id", "clinic_name", "died_at", "action", F.col("end_at").alias("old_end_at"), "new_end_at", excess.alias("excess_days")
    )
