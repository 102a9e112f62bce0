"""Rule checks on the register before it feeds reports.

Each check is one pass: the conditions of all rules become an array of
problem names per row, which is exploded into one row per broken rule. Lookups
(known facilities, cards, first death of a person) are joined in first as
small per-key aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortstat.functions.codes import icd_invalid_reason, icd_is_valid, repaired_icd
from mortstat.functions.dates import full_years
from mortstat.operators.hospital import OUTCOME_DIED
from mortstat.sinks.export import mark_complete, new_version
from mortstat.sources.tables import Register

DEATH_KIND = 2
KNOWN_KINDS = (2, 3)


def _problems(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.select(key, F.explode(arr).alias("problem")).where(F.col("problem").isNotNull())


def validate_certificates(reg: Register) -> DataFrame:
    known_fac = reg.facilities.select("facility_id").distinct().withColumn("fac_known", F.lit(True))
    chain = reg.causes.where(F.col("slot").isin(1, 2, 3)).select("cert_id").distinct().withColumn("has_chain", F.lit(True))
    c = reg.certificates.join(known_fac, "facility_id", "left").join(chain, "cert_id", "left")
    years = full_years(F.col("died_at"), F.col("born_at"))
    rules = [
        ("no_person", F.col("person_id").isNull()),
        ("no_death_time", F.col("died_at").isNull()),
        ("born_after_death", F.to_date("born_at") > F.to_date("died_at")),
        ("issued_before_death", F.to_date("issued_at") < F.to_date("died_at")),
        ("age_differs", years != F.col("stored_age")),
        ("unknown_facility", F.col("facility_id").isNull() | F.col("fac_known").isNull()),
        ("unknown_sex", F.col("sex").isNull() | ~F.col("sex").isin(0, 1)),
        ("unknown_kind", F.col("kind").isNull() | ~F.col("kind").isin(*KNOWN_KINDS)),
        ("no_causes", F.col("has_chain").isNull()),
    ]
    return _problems(c, "cert_id", rules)


def validate_hospital_stays(reg: Register) -> DataFrame:
    cards = reg.patient_cards.select("card_id", "person_id").withColumn("card_known", F.lit(True))
    known_fac = reg.facilities.select("facility_id").distinct().withColumn("fac_known", F.lit(True))
    first_death = reg.certificates.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.min("died_at").alias("first_death"))
    s = reg.hospital_stays.join(cards, "card_id", "left").join(known_fac, "facility_id", "left")
    first_fatal = s.where((F.col("outcome_id") == OUTCOME_DIED) & F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("stay_id").alias("first_fatal")
    )
    s = s.join(first_death, "person_id", "left").join(first_fatal, "person_id", "left")
    rules = [
        ("discharged_before_admitted", F.col("discharged_at") < F.col("admitted_at")),
        ("no_outcome", F.col("outcome_id").isNull()),
        ("no_facility", F.col("facility_id").isNull() | F.col("fac_known").isNull()),
        ("unknown_card", F.col("card_known").isNull()),
        ("admitted_after_death", F.col("person_id").isNotNull() & (F.col("admitted_at") > F.col("first_death"))),
        ("second_fatal_stay", (F.col("outcome_id") == OUTCOME_DIED) & (F.col("stay_id") > F.col("first_fatal"))),
    ]
    return _problems(s, "stay_id", rules)


def validate_registrations(reg: Register, as_of=dt.datetime(2025, 8, 15, 12, 0)) -> DataFrame:
    first_death = (
        reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.min("died_at").alias("first_death"))
    )
    same = Window.partitionBy("person_id", "clinic_name", "begin_at", "end_at", "purpose_id")
    r = reg.registrations.join(first_death, "person_id", "left").withColumn("first_reg", F.min("reg_id").over(same))
    as_of_day = F.to_date(F.lit(str(as_of)).cast("timestamp_ntz"))
    rules = [
        ("ends_before_begin", F.col("end_at") < F.col("begin_at")),
        ("future_end", F.to_date("end_at") > as_of_day),
        ("no_purpose", F.col("purpose_id").isNull()),
        ("no_clinic", F.col("clinic_name").isNull() | F.col("clinic_name").rlike(r"^\s*$")),
        ("begins_after_death", F.col("begin_at") > F.col("first_death")),
        ("repeated", F.col("reg_id") > F.col("first_reg")),
    ]
    return _problems(r, "reg_id", rules)


def quarantine_causes(causes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cause lines into (valid lines, quarantined lines with a reason)."""
    tagged = causes.withColumn("reason", icd_invalid_reason(F.col("icd")))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def summarise_invalid(bad: DataFrame) -> DataFrame:
    """One row per distinct (cert_id, slot, icd) of quarantined lines, with its reason and row count."""
    return bad.groupBy("cert_id", "slot", "icd").agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("n_rows"))


def invalid_causes(causes: DataFrame) -> DataFrame:
    _, bad = quarantine_causes(causes)
    return summarise_invalid(bad)


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table as a new complete version below ``root/<name>``; return the paths.

    A rerun adds a newer version instead of rewriting, so readers of the
    current version (``sinks.export.latest_version``) never see a half-written one.
    """
    paths = {}
    for name, df in tables.items():
        path = new_version(f"{root.rstrip('/')}/{name}")
        df.write.parquet(path)
        mark_complete(spark, path)
        paths[name] = path
    return paths


def quarantine_cause_tables(spark: SparkSession, causes: DataFrame, root: str) -> dict[str, str]:
    """Write the valid cause lines and the quarantined ones (with reason) as two tables."""
    good, bad = quarantine_causes(causes)
    return land_tables(spark, {"causes_valid": good, "causes_quarantined": bad}, root)


def repair_cause_codes(causes: DataFrame) -> DataFrame:
    """Every cause line with ``repaired_icd`` and an outcome: valid, missing, repaired or unrepairable."""
    repaired = repaired_icd(F.col("icd"))
    missing = F.coalesce(F.col("icd").rlike(r"\A\s*\z"), F.lit(True))
    outcome = F.when(icd_is_valid(F.col("icd")), "valid").when(missing, "missing").when(repaired.isNotNull(), "repaired").otherwise("unrepairable")
    return causes.select("*", repaired.alias("repaired_icd"), outcome.alias("outcome"))


def repaired_cause_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The lines of ``repair_cause_codes`` as a table to read in place of ``causes``, and those without a code to use.

    Lines that cannot be repaired stay in the first table with their code as typed, since reports also show lines that name no cohort.
    """
    columns = [c for c in lines.columns if c not in ("repaired_icd", "outcome")]
    code = F.coalesce("repaired_icd", "icd").alias("icd")
    return {
        "causes_repaired": lines.select(*[code if c == "icd" else c for c in columns]),
        "causes_unrepaired": lines.where(F.col("outcome").isin("missing", "unrepairable")).select(*columns, "outcome"),
    }


def orphan_child_rows(reg: Register) -> DataFrame:
    certs = reg.certificates.select("cert_id")
    cards = reg.patient_cards.select("card_id")

    def orphans(name: str, child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
        lost = child.select(key).join(parent, key, "left_anti")
        return lost.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(key).alias("orphan_ids")).select(
            F.lit(name).alias("table_name"), "orphan_rows", "orphan_ids"
        )

    return (
        orphans("causes", reg.causes, "cert_id", certs)
        .unionByName(orphans("death_details", reg.death_details, "cert_id", certs))
        .unionByName(orphans("hospital_stays", reg.hospital_stays, "card_id", cards))
    )


def unknown_facility_refs(reg: Register) -> DataFrame:
    known = reg.facilities.select("facility_id").distinct()

    def unknown(name: str, df: DataFrame) -> DataFrame:
        refs = df.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_rows"))
        return refs.join(known, "facility_id", "left_anti").select(F.lit(name).alias("table_name"), "facility_id", "n_rows")

    return unknown("certificates", reg.certificates).unionByName(unknown("hospital_stays", reg.hospital_stays))
