"""The library's jobs, each a function of (spark, folder) returning a DataFrame.

``folder`` holds the register's relations as Parquet extracts
(``certificates.parquet``, ``causes.parquet`` ...). Jobs that export reports, land
tables, link persons or fit a model run when called; the others return a plan.
Parameters default to the standard reporting run: deaths of 2023, kind 2
(death certificates), as_of 2025-08-15 12:00.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortstat.functions.codes import working_age_segment
from mortstat.functions.dates import full_years
from mortstat.operators import cohorts, hospital, persons, pivot, quality, temporal
from mortstat.plans import analytics, demography, histories, impact, nowcast, periods, reports, requests, suggest
from mortstat.session import output_dir
from mortstat.sinks.export import export_batch, mark_complete, new_version
from mortstat.sources import extract
from mortstat.sources.tables import register

# Caller-given catalog of the custom line list: sepsis, heart failure and
# unknown cause of death.
CUSTOM_CATALOG = (
    cohorts.Cohort("custom", "sepsis", (cohorts.prefix("A41"),)),
    cohorts.Cohort("custom", "heart_failure", (cohorts.prefix("I50"),)),
    cohorts.Cohort("custom", "unknown_cause", (cohorts.exact("R99"),)),
)

# The month of issue of the report by issue date, and the labels over its exports: the
# report's columns in English, slot by slot.
ISSUE_PERIOD = reports.Period(dt.date(2018, 1, 1), dt.date(2018, 1, 31))
ISSUE_LABELS = (
    "Facility", "Certificate", "Issued", "Status", "Sex", "Born", "Died", "Age", "Surname", "First name", "Patronymic", "Place",
    *(f"{what} {slot}" for slot in ("A", "B", "C", "D", "other") for what in ("Cause", "Onset", "ICD-10")),
    "Registered address", "Actual address", "Clinic", "Hospital of death",
)


def register_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job keeps its tables for the register in ``folder``, apart from those of other registers."""
    return f"{output_dir(spark, job)}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _exported(spark: SparkSession, job: str, folder: str, rows: DataFrame, exports: list[tuple], extended: set[str] = frozenset(), **options) -> DataFrame:
    """Export ``rows`` as the job's new current version, one export for each of ``exports``, and return them."""
    rows = rows.checkpoint()  # written and returned, but computed once
    keys = ["cohort", "segment"][: len(exports[0])]
    listing = spark.createDataFrame(exports, ", ".join(f"{k} string" for k in keys))
    export_batch(spark, rows, register_dir(spark, job, folder), keys, listing, extended, **options)
    return rows


def report_hospital_batch(spark: SparkSession, folder: str) -> DataFrame:
    """In-hospital deaths per cohort, exported with one file set per cohort."""
    rows = reports.hospital_batch(register(spark, folder))
    return _exported(spark, "report_hospital_batch", folder, rows, [(c.name,) for c in cohorts.HOSPITAL_CATALOG], cohorts.EXTENDED_COHORTS)


def report_by_issue_date(spark: SparkSession, folder: str, labels: Sequence[str] | None = ISSUE_LABELS) -> DataFrame:
    """In-hospital deaths certified in January 2018, whenever the death was, per hospital cohort.

    Exported per cohort under ``labels`` (None: the column names), sorted by facility in Russian alphabetical order.
    """
    rows = reports.hospital_batch(register(spark, folder), ISSUE_PERIOD, by=reports.BY_ISSUE)
    exports = [(c.name,) for c in cohorts.HOSPITAL_CATALOG]
    return _exported(spark, "report_by_issue_date", folder, rows, exports, cohorts.EXTENDED_COHORTS, labels=labels, language="ru")


def report_working_age_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Working-age deaths per cohort, exported with one part per sex."""
    rows = reports.working_age_batch(register(spark, folder))
    return _exported(spark, "report_working_age_batch", folder, rows, [(c.name, s) for c in cohorts.WORKING_AGE_CATALOG for s in ("men", "women")])


def report_corrected_batches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.corrected_batches(register(spark, folder))


def report_custom_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The common line list of a caller's catalog, exported per cohort."""
    rows = reports.custom_catalog_report(register(spark, folder), CUSTOM_CATALOG)
    return _exported(spark, "report_custom_catalog", folder, rows, [(c.name,) for c in CUSTOM_CATALOG])


def classify_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return cohorts.classify_certificates(reg.certificates, reg.causes)


def pivot_causes(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return pivot.certificate_pivot(reg.certificates, reg.causes)


def age_at_death(spark: SparkSession, folder: str) -> DataFrame:
    c = register(spark, folder).certificates
    years = full_years(F.col("died_at"), F.col("born_at"))
    return c.select(
        "cert_id",
        years.alias("full_years"),
        "stored_age",
        (years != F.col("stored_age")).alias("age_differs"),
        working_age_segment(F.col("sex"), years).alias("segment"),
    )


def asof_address(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return temporal.asof_address(reg.certificates, reg.addresses)


def address_ties_at_death(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return temporal.address_ties(reg.certificates, reg.addresses)


def clinic_at_death(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return temporal.clinic_at_death(reg.certificates, reg.registrations, reports.STANDARD_AS_OF)


def death_facility(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return hospital.death_facility(reg.certificates, reg.patient_cards, reg.hospital_stays, reg.facilities)


def latest_certificate_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """The certificate in force per person, also merged into the table kept for this register."""
    rows = persons.latest_certificate(register(spark, folder).certificates).checkpoint()
    name = re.sub(r"\W+", "-", folder).strip("-")
    persons.keep_latest(spark, rows, f"{output_dir(spark, 'latest_certificate_per_person')}/{name}")
    return rows


def preliminary_without_final(spark: SparkSession, folder: str) -> DataFrame:
    return persons.preliminary_without_final(register(spark, folder).certificates)


def link_duplicate_persons(spark: SparkSession, folder: str) -> DataFrame:
    return persons.link_duplicate_persons(register(spark, folder).certificates)


def resolve_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.resolve_periods(register(spark, folder).report_requests)


def run_requested_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each requested report, exported per request and cohort; a later run exports only what is missing.

    Each register folder has exports of its own, since request ids are unique only within it.
    """
    return requests.run_requests(spark, register(spark, folder), register_dir(spark, "run_requested_reports", folder))


def catalog_slip_impact(spark: SparkSession, folder: str) -> DataFrame:
    return impact.catalog_slip_impact(register(spark, folder))


def cohort_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return impact.cohort_restatement(register(spark, folder))


def registration_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.registration_overlaps(register(spark, folder).registrations)


def match_clinic_names(spark: SparkSession, folder: str) -> DataFrame:
    reg = register(spark, folder)
    return temporal.match_clinic_names(reg.registrations, reg.facilities)


def _quarantined_problems(spark: SparkSession, folder: str, problems: DataFrame, name: str) -> DataFrame:
    """Write ``problems`` as the current version of the quarantine table ``name``; read it back."""
    path = quality.land_tables(spark, {name: problems}, register_dir(spark, "quarantine", folder))[name]
    return spark.read.schema(problems.schema).parquet(path)


def validate_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Problems per certificate, also written as the quarantine table certificates_problems."""
    return _quarantined_problems(spark, folder, quality.validate_certificates(register(spark, folder)), "certificates_problems")


def validate_hospital_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Problems per stay, also written as the quarantine table hospital_stays_problems."""
    return _quarantined_problems(spark, folder, quality.validate_hospital_stays(register(spark, folder)), "hospital_stays_problems")


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Problems per attachment, also written as the quarantine table registrations_problems."""
    return _quarantined_problems(spark, folder, quality.validate_registrations(register(spark, folder)), "registrations_problems")


def quarantine_invalid_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined cause lines apart; summarise the quarantined ones."""
    causes = register(spark, folder).causes
    paths = quality.quarantine_cause_tables(spark, causes, register_dir(spark, "quarantine", folder))
    schema = T.StructType([*causes.schema.fields, T.StructField("reason", T.StringType())])
    bad = spark.read.schema(schema).parquet(paths["causes_quarantined"])
    return quality.summarise_invalid(bad)


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_child_rows(register(spark, folder))


def unknown_facility_refs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_facility_refs(register(spark, folder))


def suggest_icd_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the code suggester, save it with its held-out agreement, and suggest.

    The model becomes the current version below ``register_dir(spark, "suggester", folder)``, for
    reuse on new cause lines with ``suggest.load_suggester``.
    """
    causes = register(spark, folder).causes
    model = suggest.fit_suggester(causes)
    path = new_version(register_dir(spark, "suggester", folder))
    suggest.save_suggester(spark, model, path)
    mark_complete(spark, path)
    return suggest.suggest_icd_category(causes, model)


def extract_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land the nine relations of ``folder``, replacing those landed before."""
    return extract.extract_source_tables(spark, extract.ParquetSource(folder), register_dir(spark, "landing", folder))


def cohort_deaths_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_deaths_monthly(register(spark, folder))


def cohort_deaths_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_deaths_by_facility(register(spark, folder))


def hospital_share_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hospital_share_by_cohort(register(spark, folder))


def working_age_deaths_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.working_age_deaths_by_band(register(spark, folder))


def cohort_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_overlap_matrix(register(spark, folder))


def rolling_cohort_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_cohort_deaths(register(spark, folder))


def cohort_excess_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_excess_deaths(register(spark, folder))


def clinic_working_age_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clinic_working_age_deaths(register(spark, folder))


def top_death_hospitals_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_death_hospitals_by_cohort(register(spark, folder))


def approx_distinct_persons_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_persons_by_cohort(register(spark, folder))


def approx_age_quantiles_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_age_quantiles_by_cohort(register(spark, folder))


def approx_issue_lag_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_issue_lag_by_facility(register(spark, folder))


def top_underlying_causes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_underlying_causes(register(spark, folder))


def ill_defined_underlying_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ill_defined_underlying_by_facility(register(spark, folder))


def cause_chain_timing(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cause_chain_timing(register(spark, folder))


def cohort_deaths_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_deaths_by_municipality(register(spark, folder))


def cause_change_on_replacement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cause_change_on_replacement(register(spark, folder))


def perinatal_cause_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.perinatal_cause_profile(register(spark, folder))


def cause_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cause_slot_profile(register(spark, folder))


def cause_mentions_vs_underlying(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cause_mentions_vs_underlying(register(spark, folder))


def cause_chain_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cause_chain_pairs(register(spark, folder))


def slot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.slot_conflicts(register(spark, folder))


def late_certificates_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_certificates_by_month(register(spark, folder))


def deaths_by_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.deaths_by_age_sex(register(spark, folder))


def perinatal_deaths_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.perinatal_deaths_by_facility(register(spark, folder))


def hospital_mortality_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hospital_mortality_rate(register(spark, folder))


def death_within_30_days_of_discharge(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.death_within_30_days_of_discharge(register(spark, folder))


def fatal_stay_without_certificate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fatal_stay_without_certificate(register(spark, folder))


def death_facility_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.death_facility_mismatch(register(spark, folder))


def clinic_mortality_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clinic_mortality_rate(register(spark, folder))


def unattached_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unattached_deaths(register(spark, folder))


def repair_cause_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cause line with its repaired code.

    Also written as the tables ``causes_repaired``, which reports can read in place of ``causes``, and ``causes_unrepaired``.
    """
    lines = quality.repair_cause_codes(register(spark, folder).causes)
    quality.land_tables(spark, quality.repaired_cause_tables(lines), register_dir(spark, "repair_cause_codes", folder))
    return lines


def release_death_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths in groups of five or more, written as the table ``released``, with the deaths withheld per year in ``withheld``."""
    released, withheld = demography.released_groups(register(spark, folder))
    paths = quality.land_tables(spark, {"released": released, "withheld": withheld}, register_dir(spark, "release_death_statistics", folder))
    return spark.read.schema(released.schema).parquet(paths["released"])


def standardised_cohort_rates(spark: SparkSession, folder: str) -> DataFrame:
    return demography.standardised_cohort_rates(register(spark, folder))


def life_table(spark: SparkSession, folder: str) -> DataFrame:
    return demography.life_table(register(spark, folder))


def municipality_mortality_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return demography.municipality_mortality_ratio(register(spark, folder))


def hospital_days_before_death(spark: SparkSession, folder: str) -> DataFrame:
    return histories.hospital_days_before_death(register(spark, folder))


def final_diagnosis_vs_certificate(spark: SparkSession, folder: str) -> DataFrame:
    return histories.final_diagnosis_vs_certificate(register(spark, folder))


def person_history_across_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return histories.person_history_across_duplicates(register(spark, folder))


def close_attachments_of_deceased(spark: SparkSession, folder: str) -> DataFrame:
    """Attachments that ran on after the person's death.

    All attachments, corrected, are written as the table ``registrations_closed``, which reports can read in place of ``registrations``.
    """
    marked = histories.end_attachments_at_death(register(spark, folder))
    closed = {"registrations_closed": histories.corrected_attachments(marked)}
    quality.land_tables(spark, closed, register_dir(spark, "close_attachments_of_deceased", folder))
    return histories.attachments_past_death(marked)


def life_expectancy_without_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return demography.life_expectancy_without_cohort(register(spark, folder))


def redistribute_ill_defined_causes(spark: SparkSession, folder: str) -> DataFrame:
    return demography.redistributed_causes(register(spark, folder))


def nowcast_cohort_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths of 2024 per cohort and month as they could be estimated on 1 January 2025."""
    return nowcast.nowcast_cohort_deaths(register(spark, folder))
