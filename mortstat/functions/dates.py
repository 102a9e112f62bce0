"""Date expressions of the reports: display format, completed years, periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display mask of report dates: day, month and year separated by dots.
DISPLAY_DATE = "dd.MM.yyyy"

# The shape of a typed period bound: DD.MM.20YY with either separator in either
# place, from the first character to the last. The date parser refuses days and
# months that do not exist.
BOUND_SHAPE = r"\A\d{2}[.-]\d{2}[.-]20\d{2}\z"


def display_date(ts: Column) -> Column:
    """Format a timestamp as its day in ``DD.MM.YYYY`` form."""
    return F.date_format(ts, DISPLAY_DATE)


def full_years(died_at: Column, born_at: Column) -> Column:
    """Completed years between two dates.

    The difference of the years, less one when the (month, day) of death is
    before that of birth. A person born on 29 February reaches the birthday on
    1 March in other years.
    """
    d, b = F.to_date(died_at), F.to_date(born_at)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def default_start(as_of: Column) -> Column:
    """1 January of the year of ``as_of``."""
    return F.trunc(F.to_date(as_of), "year")


def default_finish(as_of: Column) -> Column:
    """The last day of the month before the month of ``as_of``."""
    return F.date_sub(F.trunc(F.to_date(as_of), "month"), 1)


def parse_bound(text: Column) -> Column:
    """The date named by a well-formed typed bound, else null.

    Only exact ``DD.MM.YYYY`` / ``DD-MM-YYYY`` text naming a real calendar day
    is accepted; ``31.02.2023``, ``1.2.2023`` or trailing text give null.
    """
    return F.when(text.rlike(BOUND_SHAPE), F.try_to_date(F.translate(text, "-", "."), DISPLAY_DATE))


def age_band_5y(years: Column) -> Column:
    """Demographic band of completed years: '0', '1-4', '5-9' ... '85-89', '90+'."""
    lo = (F.floor(years / 5) * 5).cast("int")
    return (
        F.when(years.isNull() | (years < 0), F.lit(None).cast("string"))
        .when(years == 0, F.lit("0"))
        .when(years < 5, F.lit("1-4"))
        .when(years >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string")))
    )


def working_age_band(years: Column) -> Column:
    """Five-year band from 16: '16-19', then '20-24' ... '55-59'."""
    lo = (F.floor(years / 5) * 5).cast("int")
    return (
        F.when(years.isNull() | (years < 16), F.lit(None).cast("string"))
        .when(years < 20, F.lit("16-19"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 4).cast("string")))
    )


# Units of the onset period ("time from onset to death") as typed on
# certificates, by the start of the period's last Russian word, in minutes:
# минута, час (also the abbreviation ч), сутки, день (дн., дня, дней),
# неделя, месяц, год (года, лет). Months count 30 days, years 365.
ONSET_UNITS = (
    ("мин", 1),
    ("час", 60),
    ("сут", 1440),
    ("дн", 1440),
    ("ден", 1440),
    ("нед", 10080),
    ("мес", 43200),
    ("год", 525600),
    ("лет", 525600),
)


def onset_minutes(period: Column) -> Column:
    """Approximate time from onset to death in minutes, from text like '3 дня' or 'более 10 лет'.

    Every unit counts with the number before it (1 when there is none, as in 'минуты', and half with
    'пол', as in 'полгода'), and all are added up: '1 год 2 мес'. Other words are ignored. Text without
    a unit gives null.
    """
    parts = F.regexp_extract_all(F.lower(period), F.lit(r"([0-9]*) *([а-яё]+)"), F.lit(0))

    def minutes(part: Column) -> Column:
        number, word = F.regexp_extract(part, "^[0-9]+", 0), F.regexp_extract(part, "[а-яё]+", 0)
        half = word.startswith("пол")
        unit_word = F.when(half, F.substring(word, 4, 100)).otherwise(word)
        unit = F.when(unit_word == "ч", F.lit(60))
        for stem, length in ONSET_UNITS:
            unit = unit.when(unit_word.startswith(stem), F.lit(length))
        return F.when(number == "", F.lit(1.0)).otherwise(number.cast("double")) * F.when(half, 0.5).otherwise(1.0) * unit

    known = F.filter(F.transform(parts, minutes), lambda m: m.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, m: total + m))
