"""Declared schemas of the register's relations and the report's display labels.

Every relation is read with its type declared up front, so a drifted extract
fails at the scan instead of producing silently mistyped reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CERTIFICATES = _struct(
    ("cert_id", _L), ("person_id", _L), ("facility_id", _L), ("cert_number", _S),
    ("issued_at", _TS), ("status", _S), ("sex", _I), ("born_at", _TS), ("died_at", _TS),
    ("stored_age", _I), ("surname", _S), ("first_name", _S), ("patronymic", _S), ("kind", _I),
)
CAUSES = _struct(("cert_id", _L), ("slot", _I), ("disease", _S), ("period", _S), ("icd", _S))
DEATH_DETAILS = _struct(("cert_id", _L), ("place", _S))
FACILITIES = _struct(("facility_id", _L), ("full_name", _S), ("lpu_code", _S))
REGISTRATIONS = _struct(
    ("reg_id", _L), ("person_id", _L), ("clinic_name", _S), ("begin_at", _TS),
    ("end_at", _TS), ("purpose_id", _L),
)
ADDRESSES = _struct(
    ("addr_id", _L), ("person_id", _L), ("is_actual", _I), ("begin_at", _TS),
    ("end_at", _TS), ("short_text", _S), ("full_text", _S),
)
PATIENT_CARDS = _struct(("card_id", _L), ("person_id", _L), ("opened_at", _TS))
HOSPITAL_STAYS = _struct(
    ("stay_id", _L), ("card_id", _L), ("facility_id", _L), ("admitted_at", _TS),
    ("discharged_at", _TS), ("outcome_id", _L),
)
REPORT_REQUESTS = _struct(
    ("request_id", _L), ("requested_at", _TS), ("batch", _S), ("start_text", _S),
    ("finish_text", _S),
)
STAY_DIAGNOSES = _struct(("diag_id", _L), ("stay_id", _L), ("stage", _I), ("icd", _S))
POPULATION = _struct(
    ("pop_id", _L), ("year", _I), ("municipality", _S), ("sex", _I), ("age_from", _I), ("persons", _L),
)

RELATIONS: dict[str, T.StructType] = {
    "certificates": CERTIFICATES,
    "causes": CAUSES,
    "death_details": DEATH_DETAILS,
    "facilities": FACILITIES,
    "registrations": REGISTRATIONS,
    "addresses": ADDRESSES,
    "patient_cards": PATIENT_CARDS,
    "hospital_stays": HOSPITAL_STAYS,
    "report_requests": REPORT_REQUESTS,
    "stay_diagnoses": STAY_DIAGNOSES,
    "population": POPULATION,
}
# The relations that the source system serves to the report jobs.
SOURCE_RELATIONS = [
    "certificates", "causes", "death_details", "facilities", "registrations", "addresses", "patient_cards", "hospital_stays", "report_requests",
]

# Report columns in output order (common report; the extended report adds
# death_facility_name at the end).
HEADER_COLUMNS = [
    "facility_name", "cert_number", "issue_date", "status", "sex_code", "birth_date",
    "death_date", "age", "surname", "first_name", "patronymic", "place",
]
PIVOT_COLUMNS = [f"{field}_{n}" for n in range(1, 6) for field in ("disease", "period", "icd")]
TAIL_COLUMNS = ["registered_address", "actual_address", "clinic_name"]
COMMON_COLUMNS = HEADER_COLUMNS + PIVOT_COLUMNS + TAIL_COLUMNS
EXTENDED_COLUMNS = COMMON_COLUMNS + ["death_facility_name"]

# Display labels of the exported line lists, in column order: facility,
# number, issue date, status, sex, birth date, death date, age, surname, first
# name, patronymic, place of death, then cause, onset period and ICD-10 code of
# chain lines A, B, C, D and of other conditions, registered address, actual
# address, clinic of attachment, and (extended only) hospital of death by stay
# outcomes.
EXTENDED_LABELS = (
    "ЛПУ", "Номер", "Дата выдачи", "Статус", "Пол", "ДР", "ДС", "Возраст", "Фамилия", "Имя",
    "Отчество", "Место", "Причина А", "Период А", "МКБ А", "Причина Б", "Период Б", "МКБ Б",
    "Причина В", "Период В", "МКБ В", "Причина Г", "Период Г", "МКБ Г", "Причина проч.",
    "Период проч.", "МКБ Проч.", "Адрес регистрации", "Адрес проживания (фактический)",
    "ЛПУ обслуживания", "ЛПУ смерти (по исходам ИБ)",
)
COMMON_LABELS = EXTENDED_LABELS[:-1]
