"""The grade model on held-out inspections."""

from conftest import data_dir
from zonekit.plans import models
from zonekit.sources.tables import Sources


def test_held_out_accuracy(spark):
    src = Sources(spark, data_dir("sf0.01"))
    model, test_rows = models.train(src)
    row = models.held_out_accuracy(model, test_rows).first()
    grades = test_rows.select("label").distinct().count()
    assert row.accuracy > 1.0 / grades
    assert row.accuracy >= row.majority_accuracy - 0.05


def test_split_is_stable(spark):
    src = Sources(spark, data_dir("sf0.001"))
    rows = models.training_rows(src)
    fit_a, test_a = models.split(rows)
    fit_b, test_b = models.split(rows.repartition(5))

    def ids(df):
        return sorted(r.inspection_id for r in df.select("inspection_id").collect())

    assert ids(test_a) == ids(test_b)
    assert ids(fit_a) == ids(fit_b)
    assert set(ids(test_a)).isdisjoint(ids(fit_a))
