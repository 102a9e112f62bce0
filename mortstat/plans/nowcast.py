"""Deaths of the past year estimated before all their certificates are in.

How certificates of a month keep arriving is learned from earlier months: by how much the
number of those with a delay of up to d months grew when one more month had passed.
Certificates are counted per month of death and delay first, so everything that
is learned comes from a table as long as the register's months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortstat.operators.cohorts import STANDARD_CATALOG, cohort_members, cohort_names
from mortstat.plans.reports import DEATH_KIND
from mortstat.sources.tables import Register

REPLACING = "взамен"  # how the status of a replacing certificate begins


def _month_number(date: F.Column) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def arrival_factors(cells: DataFrame, months: int = 12) -> DataFrame:
    """By what factor a month's count will still grow: distance int, factor double.

    ``cells`` has the certificates known (``n``) per ``distance``, the months from the death to
    the last closed month, and ``delay``. A step from delay d to d + 1 is learned from the
    months that are far enough away to show both. Distances that will not grow are left out.
    """
    longest = F.col("distance") - 1
    steps = cells.where("delay <= distance and distance > 0").withColumn("d", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), longest)))
    growth = steps.groupBy("d").agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("sooner"))
    reached = F.explode(F.sequence(F.lit(0), F.least("d", F.lit(months - 1)))).alias("distance")
    return growth.where("sooner > 0").select(reached, (F.col("later") / F.col("sooner")).alias("growth")).groupBy("distance").agg(F.product("growth").alias("factor"))


def nowcast_cohort_deaths(reg: Register, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per cohort and month of the year before ``as_of``: certificates known by then, expected in the end, and in fact counted.

    ``as_of`` is the first day of a month. Replacing certificates do not count, since they repeat a death.
    """
    status = F.coalesce(F.lower(F.trim("status")), F.lit(""))
    counted = reg.certificates.where((F.col("kind") == DEATH_KIND) & F.col("died_at").isNotNull() & F.col("issued_at").isNotNull() & ~status.startswith(REPLACING)).select(
        "cert_id",
        (_month_number(F.lit(as_of)) - 1 - _month_number(F.col("died_at"))).alias("distance"),
        F.greatest(F.lit(0), _month_number(F.col("issued_at")) - _month_number(F.col("died_at"))).alias("delay"),
        (F.col("issued_at") < F.lit(as_of).cast("timestamp_ntz")).alias("is_known"),
    )
    factors = arrival_factors(counted.where("is_known").groupBy("distance", "delay").agg(F.count(F.lit(1)).alias("n")))
    past = counted.where(F.col("distance").between(0, 11))
    per_month = (
        cohort_members(past, reg.causes)
        .join(past, "cert_id")
        .groupBy("cohort", "distance")
        .agg(F.count_if("is_known").alias("known"), F.count(F.lit(1)).alias("final"))
    )
    every = reg.spark.createDataFrame([(c, d) for c in cohort_names(STANDARD_CATALOG) for d in range(12)], "cohort string, distance int")
    known = F.coalesce("known", F.lit(0))
    return every.join(per_month, ["cohort", "distance"], "left").join(factors, "distance", "left").select(
        "cohort",
        F.add_months(F.lit(as_of), -1 - F.col("distance")).alias("month"),
        known.alias("known"),
        (known * F.coalesce("factor", F.lit(1.0))).alias("expected"),
        F.coalesce("final", F.lit(0)).alias("final"),
    )
