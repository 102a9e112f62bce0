"""Inpatient records: fatal stays and the hospital of death.

The hospital of death has no date condition: it depends on the person only.
So fatal stays are aggregated per person and named facility first, and only
that small result is joined to the certificates. A person with many
certificates (the shared id of unidentified bodies) multiplies one row per
named hospital, never the raw stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortstat.functions.codes import blank_to_null

# Stay outcome meaning the patient died in hospital.
OUTCOME_DIED = 92094160


def fatal_stays(patient_cards: DataFrame, hospital_stays: DataFrame) -> DataFrame:
    """Fatal stays with the person of their card (cards without a person drop out)."""
    cards = patient_cards.where(F.col("person_id").isNotNull()).select("card_id", "person_id")
    stays = hospital_stays.where(F.col("outcome_id") == OUTCOME_DIED).select("stay_id", "card_id", "facility_id", "admitted_at", "discharged_at")
    return stays.join(cards, "card_id", "inner")


def death_facility_per_person(patient_cards: DataFrame, hospital_stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """(person_id, death_facility_name, n_stays): named hospitals of fatal stays.

    The name is the facility's full name, null when the facility is null,
    unknown or unnamed; equal names of different ids merge.
    """
    names = facilities.select("facility_id", blank_to_null(F.col("full_name")).alias("death_facility_name"))
    return (
        fatal_stays(patient_cards, hospital_stays)
        .join(names, "facility_id", "left")
        .groupBy("person_id", "death_facility_name")
        .agg(F.count(F.lit(1)).alias("n_stays"))
    )


def death_facility(certificates: DataFrame, patient_cards: DataFrame, hospital_stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per certificate and distinct hospital of death; null and 0 when none."""
    per_person = death_facility_per_person(patient_cards, hospital_stays, facilities)
    return certificates.select("cert_id", "person_id").join(per_person, "person_id", "left").select(
        "cert_id", "death_facility_name", F.coalesce("n_stays", F.lit(0)).cast("bigint").alias("n_stays")
    )
