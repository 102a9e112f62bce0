"""Rates, life tables and releases on a small made-up population with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import cause, cert, make_register
from conftest import folder

from mortstat import jobs
from mortstat.plans import demography
from mortstat.sources.tables import register


def _died(cert_id, year, age, day=1, **more):
    died = dt.datetime(year, 6, day, 10)
    return cert(cert_id, died_at=died, born_at=dt.datetime(year - age, 1, 1), **more)


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_a_person_counts_once_a_day(spark):
    certs = [
        _died(1, 2020, 50, person_id=7), _died(2, 2020, 50, person_id=7, sex=9), _died(3, 2020, 50, day=2, person_id=7),
        _died(4, 2020, 50, kind=3), cert(5, died_at=None),
    ]
    nobody = [(*c[:1], None, *c[2:]) for c in (_died(6, 2020, 0), _died(7, 2020, 0))]
    found = _rows(demography.counted_deaths(make_register(spark, certificates=certs + nobody)), "cert_id")
    assert sorted(found) == [(2,), (3,), (6,), (7,)]
    assert (found[(2,)].sex, found[(2,)].band, found[(6,)].band) == (None, "50-54", "0")


def test_rates_are_weighted_by_the_population_of_2018(spark):
    # 2018: a quarter of the people are 50, the others 80. In 2019 it is the other way round.
    people = [(1, 2018, "a", 1, 50, 250), (2, 2018, "a", 0, 80, 700), (3, 2018, None, 0, 80, 50), (4, 2019, "a", 1, 50, 300), (5, 2019, "a", 0, 80, 100)]
    certs = [_died(1, 2019, 52), _died(2, 2019, 84), _died(3, 2019, 84), _died(4, 2019, 20), _died(5, 2020, 52)]
    reg = make_register(spark, certificates=certs, causes=[cause(i, 1, "I21.1") for i in range(1, 6)], population=people)
    rates = _rows(demography.standardised_cohort_rates(reg), "cohort", "year")
    assert len(rates) == 133
    row = rates[("I21_stac_pd", 2019)]
    assert (row.deaths, row.population, row.crude_rate) == (4, 400, pytest.approx(1000))
    assert row.standardised_rate == pytest.approx(100_000 * (0.25 * 1 / 300 + 0.75 * 2 / 100))
    assert tuple(rates[("I21_stac_pd", 2020)])[2:] == (1, 0, None, None)
    assert tuple(rates[("C44_trud_pd", 2018)])[2:] == (0, 1000, 0, 0)


def test_life_table_carries_survivors_and_years(spark):
    people = [(i, 2021, "a", 1, first, 1000) for i, first in enumerate(demography.BAND_STARTS)]
    certs = [_died(i, 2021, 0) for i in range(100)] + [_died(100 + i, 2021, 40) for i in range(100)] + [_died(200 + i, 2021, 95) for i in range(200)]
    table = _rows(demography.life_table(make_register(spark, certificates=certs, population=people)), "year", "sex", "band")
    assert len(table) == 280
    infant = 0.1 / (1 + 0.9 * 0.1)
    middle = 5 * 0.1 / (1 + 2.5 * 0.1)
    alive = 100_000 * (1 - infant)
    assert table[(2021, 1, "0")].death_probability == pytest.approx(infant) and table[(2021, 1, "40-44")].survivors == pytest.approx(alive)
    old = table[(2021, 1, "90+")]
    assert (old.death_probability, old.life_expectancy) == (1, pytest.approx(5)) and old.survivors == pytest.approx(alive * (1 - middle))
    at_forty = 5 * (1 - middle) + 2.5 * middle + (1 - middle) * (45 + 5)
    assert table[(2021, 1, "40-44")].life_expectancy == pytest.approx(at_forty)
    born = (1 - infant) + 0.1 * infant + (1 - infant) * (39 + at_forty)
    assert table[(2021, 1, "0")].life_expectancy == pytest.approx(born)
    women = table[(2021, 0, "0")], table[(2021, 0, "1-4")]
    assert women[0].survivors == 100_000 and [women[0].death_probability, women[0].life_expectancy, women[1].survivors] == [None] * 3


def test_expected_deaths_follow_the_regions_rates(spark):
    people = [(1, 2022, " г. Орёл ", 1, 50, 100), (2, 2022, "Г. ОРЕЛ", 1, 50, 100), (3, 2022, "Степной р-н", 1, 50, 300), (4, 2022, None, 1, 50, 500)]
    certs = [_died(i, 2022, 51, person_id=i) for i in range(1, 6)]
    text = "1, обл., {}, ул. Мира".format
    homes = [
        (1, 1, 0, dt.datetime(2010, 1, 1), None, "", text("Степной р-н")), (2, 1, 1, None, None, "", text("г. Орел")),  # lives elsewhere than registered
        (3, 2, 1, dt.datetime(2001, 1, 1), None, "", text("г. Орёл")), (4, 2, 1, dt.datetime(2000, 1, 1), None, "", text("Степной р-н")),
        (5, 3, 1, None, dt.datetime(2022, 5, 31), "", text("г. Орёл")),  # moved away the day before
        (6, 4, 1, None, None, "", "no place"), (7, 4, 0, None, None, "", text("Степной р-н")),
    ]
    found = _rows(demography.municipality_mortality_ratio(make_register(spark, certificates=certs, population=people, addresses=homes)), "municipality")
    assert {k[0]: tuple(r)[2:] for k, r in found.items()} == {"Г. ОРЕЛ": (200, 2, 1.0, 2.0), "СТЕПНОЙ Р-Н": (300, 0, 1.5, 0.0)}


def test_small_groups_are_rolled_up_or_withheld(spark):
    codes = ["I21.1"] * 5 + ["I22.1"] * 4 + ["I25.1"] * 2 + ["J18.9"] * 4 + ["", "K70.1"] + ["C50.1"]
    certs = [_died(i, 2020, 50 if i < 17 else 20) for i in range(len(codes))]
    released, withheld = demography.released_groups(make_register(spark, certificates=certs, causes=[cause(i, 1, c) for i, c in enumerate(codes)]))
    assert sorted(tuple(r)[3:] for r in released.collect()) == [("all", None, 6), ("category", "I21", 5), ("letter", "I", 6)]
    assert [tuple(r) for r in withheld.where("withheld > 0").collect()] == [(2020, 1)]


def test_released_deaths_and_withheld_ones_are_all_deaths(spark):
    rows = jobs.release_death_statistics(spark, folder("odd"))
    assert rows.columns == ["year", "sex", "band", "level", "cause", "deaths"] and rows.where("deaths < 5").isEmpty()
    released, withheld = demography.released_groups(jobs.register(spark, folder("odd")))
    total = sum(r.deaths for r in released.collect()) + sum(r.withheld for r in withheld.collect())
    assert total == demography.counted_deaths(jobs.register(spark, folder("odd"))).count()


def test_life_without_a_cause_is_longer(spark):
    people = [(i, 2021, "a", 1, first, 1000) for i, first in enumerate(demography.BAND_STARTS)]
    certs = [_died(i, 2021, 40) for i in range(100)] + [_died(100 + i, 2021, 95) for i in range(200)]
    causes = [cause(i, 1, "I21.1" if i < 50 else "C44.1" if i >= 100 else "J18") for i in range(300)]
    reg = make_register(spark, certificates=certs, causes=causes, population=people)
    found = _rows(demography.life_expectancy_without_cohort(reg), "cohort", "year", "sex")
    assert len(found) == 266
    born = _rows(demography.life_table(reg), "year", "sex", "band")[(2021, 1, "0")].life_expectancy

    def years(deaths):
        q = 5 * deaths / 1000 / (1 + 2.5 * deaths / 1000)
        return 40 + 5 * (1 - q) + 2.5 * q + (1 - q) * (45 + 5)

    heart = found[("I21_stac_pd", 2021, 1)]
    assert tuple(heart)[3:] == (50, pytest.approx(years(100)), pytest.approx(years(50))) and heart.life_expectancy == born
    assert tuple(found[("C44_trud_pd", 2021, 1)])[3:] == (200, born, None)  # nobody else dies at 90 or later
    assert tuple(found[("I22_stac_pd", 2021, 1)])[3:] == (0, born, born)
    assert tuple(found[("I21_stac_pd", 2021, 0)])[3:] == (0, None, None)


def test_ill_defined_deaths_are_shared_within_their_group(spark):
    codes = {1: "I21.1", 2: "I21.9", 3: "J18", 4: "R99", 5: None, 6: "r54", 7: "?", 8: "C44"}
    ages = {6: 20, 7: 20, 8: 70}  # the others are 50
    certs = [_died(i, 2020, ages.get(i, 50)) for i in codes] + [_died(9, 2021, 50)]
    reg = make_register(spark, certificates=certs, causes=[cause(i, 1, c, "?") for i, c in codes.items()])
    found = {r[:2]: r[2:] for r in map(tuple, demography.redistributed_causes(reg).collect())}
    assert found == {
        (2020, "I21"): (2, pytest.approx(2 + 2 * 2 / 3)), (2020, "J18"): (1, pytest.approx(1 + 2 / 3)), (2020, "C44"): (1, 1.0),
        (2020, None): (0, 2.0), (2021, None): (0, 1.0),
    }


def test_all_deaths_stay_in_the_redistributed_table(spark):
    rows = jobs.redistribute_ill_defined_causes(spark, folder("odd")).groupBy("year").sum("adjusted_deaths")
    counted = demography.counted_deaths(register(spark, folder("odd"))).groupBy("year").count()
    assert {r[0]: pytest.approx(r[1]) for r in rows.collect()} == {r[0]: r[1] for r in counted.collect()}
