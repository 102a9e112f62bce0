"""Mortality measured against the living population.

Deaths are counted once per person: of a person's certificates for the same day of death
only the last one counts. Both deaths and population are first added up to cells of year,
sex, age band and, where needed, cohort or place. Everything after that works on these
small tables, whose size does not grow with the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortstat.functions.codes import norm_name
from mortstat.functions.dates import age_band_5y, full_years
from mortstat.operators.cohorts import STANDARD_CATALOG, cohort_members, cohort_names
from mortstat.operators.quality import repair_cause_codes
from mortstat.operators.temporal import ACTUAL, REGISTERED
from mortstat.plans.analytics import underlying_category
from mortstat.plans.reports import DEATH_KIND
from mortstat.sources.tables import Register

YEARS = range(2018, 2025)
STANDARD_YEAR = 2018
# First ages of the demographic bands; the last band is open.
BAND_STARTS = (0, 1, *range(5, 95, 5))
PER = 100_000
CELL = ["year", "sex", "band"]


def counted_deaths(reg: Register) -> DataFrame:
    """cert_id, person_id, died_at, year, sex (null unless 0 or 1), band of every counted death.

    Kind 2 certificates with a known time of death; of those with one person and day of
    death the greatest cert_id. Certificates without a person all count.
    """
    known = reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("died_at").isNotNull()).select(
        "cert_id",
        "person_id",
        "died_at",
        F.year("died_at").alias("year"),
        F.when(F.col("sex").isin(0, 1), F.col("sex")).alias("sex"),
        age_band_5y(full_years(F.col("died_at"), F.col("born_at"))).alias("band"),
    )
    columns = known.columns
    last = known.where("person_id is not null").groupBy("person_id", F.to_date("died_at")).agg(F.max(F.struct(*columns)).alias("c"))
    return last.select("c.*").unionByName(known.where("person_id is null"))


def _banded_population(reg: Register) -> DataFrame:
    return reg.population.withColumn("band", age_band_5y(F.col("age_from")))


def standardised_cohort_rates(reg: Register) -> DataFrame:
    """Deaths of each cohort and year per 100,000 inhabitants, as they are and at the age structure of 2018."""
    population = _banded_population(reg).groupBy("year", "band").agg(F.sum("persons").alias("persons")).checkpoint()
    standard = population.where((F.col("year") == STANDARD_YEAR) & F.col("band").isNotNull()).select("band", F.col("persons").alias("standard"))
    whole = standard.agg(F.sum("standard")).first()[0]
    deaths = counted_deaths(reg)
    members = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", "year", "band"), "cert_id")
    cells = members.groupBy("cohort", "year", "band").agg(F.count(F.lit(1)).alias("deaths"))
    weighted = F.col("standard") * F.try_divide("deaths", "persons")
    rates = (
        cells.join(population, ["year", "band"], "left")
        .join(standard, "band", "left")
        .groupBy("cohort", "year")
        .agg(F.sum("deaths").alias("deaths"), F.sum(weighted).alias("weighted"))
    )
    every = reg.spark.createDataFrame([(c, y) for c in cohort_names(STANDARD_CATALOG) for y in YEARS], "cohort string, year int")
    per_year = population.groupBy("year").agg(F.sum("persons").alias("population"))
    return (
        every.join(rates, ["cohort", "year"], "left")
        .join(per_year, "year", "left")
        .select(
            "cohort",
            "year",
            F.coalesce("deaths", F.lit(0)).alias("deaths"),
            F.coalesce("population", F.lit(0)).alias("population"),
            F.try_divide(PER * F.coalesce("deaths", F.lit(0)), "population").alias("crude_rate"),
            F.when(F.col("population") > 0, F.try_divide(PER * F.coalesce("weighted", F.lit(0.0)), F.lit(whole).cast("double"))).alias("standardised_rate"),
        )
    )


def _life_cells(reg: Register) -> DataFrame:
    """year, sex, band with its first age and length, deaths and persons, for every cell of the life tables."""
    lengths = [b - a for a, b in zip(BAND_STARTS, BAND_STARTS[1:])] + [None]
    bands = [(s, first, n) for s in (0, 1) for first, n in zip(BAND_STARTS, lengths)]
    every = reg.spark.createDataFrame([(y, *b) for y in YEARS for b in bands], "year int, sex int, first int, n int")
    every = every.withColumn("band", age_band_5y(F.col("first")))
    deaths = counted_deaths(reg).groupBy(*CELL).agg(F.count(F.lit(1)).alias("deaths"))
    persons = _banded_population(reg).groupBy(*CELL).agg(F.sum("persons").alias("persons"))
    return every.join(deaths, CELL, "left").join(persons, CELL, "left").fillna(0, ["deaths", "persons"])


def _with_life_columns(rows: DataFrame, by: list[str]) -> DataFrame:
    """Adds death_probability, survivors and life_expectancy to the cells of one life table for each ``by``.

    In a band of n years a share q = n*m / (1 + (n-a)*m) dies, m being deaths per person
    and a the years that those who die live in it (a tenth of the first year, else half
    the band). Cells without persons have no rate, so nothing that follows from them is known.
    """
    ages = Window.partitionBy(*by).orderBy("first")
    before, onwards = ages.rowsBetween(Window.unboundedPreceding, -1), ages.rowsBetween(0, Window.unboundedFollowing)
    last, n, m, a, q, alive = F.col("n").isNull(), F.col("n"), F.col("m"), F.col("a"), F.col("death_probability"), F.col("survivors")
    unknown = F.when(q.isNull(), 1)
    left = alive * (1 - q)
    return (
        rows.withColumn("m", F.try_divide("deaths", "persons"))
        .withColumn("a", F.when(F.col("first") == 0, 0.1).otherwise(n / 2))
        .withColumn("death_probability", F.when(last, 1.0).when(m.isNotNull(), F.least(F.lit(1.0), n * m / (1 + (n - a) * m))))
        .withColumn("survivors", F.when(F.count(unknown).over(before) == 0, PER * F.coalesce(F.product(1 - q).over(before), F.lit(1.0))))
        .withColumn("lived", F.when(last, F.try_divide(alive, m)).otherwise(n * left + a * (alive - left)))
        .withColumn("to_live", F.when(F.count(F.when(F.col("lived").isNull(), 1)).over(onwards) == 0, F.sum("lived").over(onwards)))
        .withColumn("life_expectancy", F.try_divide("to_live", "survivors"))
    )


def life_table(reg: Register) -> DataFrame:
    """Yearly life tables by sex: of 100,000 born, how many reach each age band, and how many years they have left."""
    rows = _with_life_columns(_life_cells(reg), ["year", "sex"])
    return rows.select(*CELL, "deaths", "persons", "death_probability", "survivors", "life_expectancy")


def life_expectancy_without_cohort(reg: Register) -> DataFrame:
    """Life expectancy at birth per year and sex, as it is and if nobody had died of a cohort's causes.

    Those deaths are taken out of every age band, while the population stays as it was.
    """
    cells = _life_cells(reg).checkpoint()
    deaths = counted_deaths(reg)
    members = cohort_members(deaths, reg.causes).join(deaths.select("cert_id", *CELL), "cert_id")
    removed = members.groupBy("cohort", *CELL).agg(F.count(F.lit(1)).alias("removed"))
    names = F.explode(F.array(*[F.lit(c) for c in cohort_names(STANDARD_CATALOG)]))
    spared = cells.withColumn("cohort", names).join(removed, ["cohort", *CELL], "left").fillna(0, ["removed"])
    table = _with_life_columns(spared.withColumn("deaths", F.col("deaths") - F.col("removed")), ["cohort", "year", "sex"])
    without = table.groupBy("cohort", "year", "sex").agg(
        F.sum("removed").alias("deaths"), F.max(F.when(F.col("first") == 0, F.col("life_expectancy"))).alias("without_cohort")
    )
    born = _with_life_columns(cells, ["year", "sex"]).where("first = 0").select("year", "sex", "life_expectancy")
    known = F.when(F.col("life_expectancy").isNotNull(), F.col("without_cohort")).alias("without_cohort")
    return without.join(born, ["year", "sex"]).select("cohort", "year", "sex", "deaths", "life_expectancy", known)


def municipality_mortality_ratio(reg: Register) -> DataFrame:
    """Deaths per year and municipality against those expected at the region's rates by sex and age.

    A death belongs to the place named in the address valid on its day, the actual
    residence before the registered one. The region's rates count deaths without a place too.
    """
    cell = ["year", "sex", "band"]
    known = F.col("sex").isin(0, 1) & F.col("band").isNotNull()
    deaths = counted_deaths(reg).where(known)
    place = norm_name(F.try_element_at(F.split("full_text", ","), F.lit(3)))
    day = F.to_date("died_at")
    addresses = reg.addresses.where(F.col("is_actual").isin(REGISTERED, ACTUAL)).select(
        "person_id", F.struct("is_actual", "begin_at", "addr_id", F.nullif(place, F.lit("")).alias("municipality")).alias("address"), F.to_date("end_at").alias("end_day")
    )
    valid = (F.col("address.begin_at").isNull() | (F.to_date("address.begin_at") <= day)) & (F.col("end_day").isNull() | (F.col("end_day") >= day))
    placed = deaths.join(addresses, "person_id").where(valid).groupBy("cert_id", "year").agg(F.max("address").alias("address"))
    observed = placed.groupBy("year", "address.municipality").agg(F.count(F.lit(1)).alias("observed"))

    population = _banded_population(reg).where(known).withColumn("municipality", norm_name(F.col("municipality")))
    local = population.groupBy("municipality", *cell).agg(F.sum("persons").alias("persons")).checkpoint()
    rates = (
        local.groupBy(*cell)
        .agg(F.sum("persons").alias("all_persons"))
        .join(deaths.groupBy(*cell).agg(F.count(F.lit(1)).alias("deaths")), cell)
        .select(*cell, F.try_divide("deaths", "all_persons").alias("rate"))
    )
    expected = (
        local.where("municipality <> ''")
        .join(rates, cell, "left")
        .groupBy("year", "municipality")
        .agg(F.sum("persons").alias("persons"), F.coalesce(F.sum(F.col("persons") * F.col("rate")), F.lit(0.0)).alias("expected"))
        .where("persons > 0")
    )
    counted = expected.join(observed, ["year", "municipality"], "left").withColumn("observed", F.coalesce("observed", F.lit(0)))
    return counted.select("year", "municipality", "persons", "observed", "expected", F.try_divide("observed", "expected").alias("ratio"))


def released_groups(reg: Register, smallest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deaths per year, sex, age band and cause in groups of at least ``smallest``, and per year the deaths withheld.

    Deaths whose underlying category is too rare in their group are counted under the category's
    letter, and where that is too rare under no cause. No death counts twice, and no
    group of fewer than ``smallest`` is shown.
    """
    who = ["year", "sex", "band"]
    deaths = counted_deaths(reg)
    causes = underlying_category(reg.causes.join(deaths.select("cert_id"), "cert_id", "left_semi"))
    left = deaths.join(causes, "cert_id", "left").groupBy(*who, F.col("underlying").alias("cause")).agg(F.count(F.lit(1)).alias("deaths")).checkpoint()
    released = []
    for level, coarser in (("category", F.substring("cause", 1, 1)), ("letter", F.lit(None).cast("string")), ("all", None)):
        released.append(left.where(F.col("deaths") >= smallest).select(*who, F.lit(level).alias("level"), "cause", "deaths"))
        left = left.where(F.col("deaths") < smallest)
        if coarser is not None:
            left = left.groupBy(*who, coarser.alias("cause")).agg(F.sum("deaths").alias("deaths"))
    return released[0].unionByName(released[1]).unionByName(released[2]), left.groupBy("year").agg(F.sum("deaths").alias("withheld"))


def redistributed_causes(reg: Register) -> DataFrame:
    """Deaths per year and underlying category, with those of no or an ill-defined cause (R00-R99) shared out.

    Each group of year, sex and age band shares its own such deaths among its other
    categories in proportion to their deaths; a group without others keeps them under no
    category. Mistyped codes count as repaired. A year's adjusted deaths add up to all its deaths.
    """
    deaths = counted_deaths(reg)
    lines = repair_cause_codes(reg.causes.join(deaths.select("cert_id"), "cert_id", "left_semi"))
    causes = underlying_category(lines.withColumn("icd", F.col("repaired_icd")))
    category = F.when(~F.startswith("underlying", F.lit("R")), F.col("underlying")).alias("category")
    cells = deaths.join(causes, "cert_id", "left").groupBy(*CELL, category).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*CELL)
    defined, is_defined = F.sum(F.when(F.col("category").isNotNull(), F.col("n"))).over(group), F.col("category").isNotNull()
    shared = cells.withColumn("defined", defined).withColumn("all_deaths", F.sum("n").over(group))
    # A group's defined categories together stand for all its deaths.
    adjusted = F.when(is_defined, F.col("n") * F.col("all_deaths") / F.col("defined")).otherwise(F.col("n").cast("double"))
    return (
        shared.where(is_defined | F.col("defined").isNull())
        .groupBy("year", "category")
        .agg(F.sum(F.when(is_defined, F.col("n")).otherwise(0)).alias("deaths"), F.sum(adjusted).alias("adjusted_deaths"))
    )
