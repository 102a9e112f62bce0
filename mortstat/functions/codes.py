"""Column expressions for codes, names and small recodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed ICD-10 code: a capital Latin letter, two digits, and optionally
# a dot and one digit.
ICD_PATTERN = r"\A[A-Z][0-9]{2}(\.[0-9])?\z"

# Cyrillic capitals that look like Latin ones, and the Latin ones.
LOOKALIKES = ("АВЕКМНОРСТУХІ", "ABEKMHOPCTYXI")

SEX_MALE, SEX_FEMALE = 1, 0


def blank_to_null(text: Column) -> Column:
    """Empty text as null, the way the source system treats it."""
    return F.nullif(text, F.lit(""))


def sex_code(sex: Column) -> Column:
    """Displayed sex: 2 for female (0), 1 for anything else, null included."""
    return F.when(sex == SEX_FEMALE, F.lit(2)).otherwise(F.lit(1)).cast("int")


def working_age_segment(sex: Column, years: Column) -> Column:
    """'men' for sex 1 aged 16-59, 'women' for sex 0 aged 16-54, else null."""
    return (
        F.when((sex == SEX_MALE) & (years >= 16) & (years < 60), F.lit("men"))
        .when((sex == SEX_FEMALE) & (years >= 16) & (years < 55), F.lit("women"))
        .otherwise(F.lit(None).cast("string"))
    )


def icd_category(icd: Column) -> Column:
    """First three characters of the trimmed, upper-cased code; null when empty."""
    code = F.upper(F.trim(icd))
    return F.when(code.isNotNull() & (code != ""), F.substring(code, 1, 3))


def icd_is_valid(icd: Column) -> Column:
    return F.coalesce(icd.rlike(ICD_PATTERN), F.lit(False))


def repaired_icd(icd: Column) -> Column:
    """The well-formed code meant by a mistyped one; null where none can be told.

    Undone, in this order: outer white space, small letters, Cyrillic look-alikes, a comma for
    the dot, one final asterisk or plus, and a missing dot before the third digit. A well-formed code stays as it is.
    """
    code = F.upper(F.regexp_replace(icd, r"^\s+|\s+$", ""))
    code = F.regexp_replace(F.translate(code, LOOKALIKES[0] + ",", LOOKALIKES[1] + "."), r"[*+]\z", "")
    code = F.regexp_replace(code, r"\A([A-Z][0-9]{2})([0-9])\z", "$1.$2")
    return F.when(icd_is_valid(icd), icd).when(icd_is_valid(code), code)


def icd_invalid_reason(icd: Column) -> Column:
    """Why a code is not well formed (null when it is): the first that applies."""
    return (
        F.when(icd.isNull() | (icd == ""), F.lit("missing"))
        .when(icd.rlike(ICD_PATTERN), F.lit(None).cast("string"))
        .when(icd.rlike(r"^\s|\s$"), F.lit("blank"))
        .when(icd.rlike(r"[^\x00-\x7F]"), F.lit("non_latin"))
        .when(icd.rlike(r"[a-z]"), F.lit("lower_case"))
        .when(icd.rlike(r"^[A-Z][0-9]{3}$"), F.lit("no_dot"))
        .otherwise(F.lit("other"))
    )


def norm_name(text: Column) -> Column:
    """Name key tolerant of blanks, case and the ё/е spelling.

    Leading and trailing white space removed, inner runs made one space,
    upper-cased, Ё read as Е.
    """
    squeezed = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ | $", "")
    return F.translate(F.upper(squeezed), "Ё", "Е")


def norm_person_part(text: Column) -> Column:
    """Name part for person linkage: trimmed, upper-cased, Ё read as Е."""
    return F.translate(F.upper(F.trim(text)), "Ё", "Е")


def municipality(address: Column) -> Column:
    """Town or rural district of a full address text, lower-cased with blanks collapsed.

    Full addresses read 'postcode, region, town or district, ...'; the third
    comma-separated part names the municipality ('г. веринск', 'степной р-н').
    Null when the text is null or has fewer than three parts.
    """
    part = F.try_element_at(F.split(address, ","), F.lit(3))
    norm = F.lower(F.trim(F.regexp_replace(part, r"\s+", " ")))
    return F.when(norm != "", norm)
