"""The code suggester: held-out quality, coverage of the rows to fix, and a saved-model round trip."""

from __future__ import annotations

from compare import rows_of_spark
from conftest import folder
from pyspark.sql import functions as F

from mortstat.plans import suggest
from mortstat.sources.tables import register


def test_suggester_quality_coverage_and_round_trip(spark, scratch):
    causes = register(spark, folder("sf0.01")).causes
    model = suggest.fit_suggester(causes)
    assert model.holdout_rows > 0
    assert model.agreement >= 0.85

    out = suggest.suggest_icd_category(causes, model)
    assert out.count() == suggest.rows_to_suggest(causes).count()
    labels = set(model.labels)
    assert labels == {r.label_text for r in suggest.training_rows(causes).select("label_text").distinct().collect()}
    assert {r.suggested_category for r in out.select("suggested_category").distinct().collect()} <= labels
    assert out.where(F.col("suggested_category").isNull()).count() == 0

    suggest.save_suggester(spark, model, scratch)
    loaded = suggest.load_suggester(spark, scratch)
    assert loaded.labels == model.labels
    assert abs(loaded.agreement - model.agreement) < 1e-12
    assert rows_of_spark(suggest.suggest_icd_category(causes, loaded)) == rows_of_spark(out)


def test_odd_rows_get_suggestions_too(spark):
    causes = register(spark, folder("odd")).causes
    out = suggest.suggest_icd_category(causes)
    assert out.count() == suggest.rows_to_suggest(causes).count()
