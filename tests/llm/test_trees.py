"""Tests that exported tree ensembles produce the same scores as the fitted models."""

import numpy as np
import pytest

from shoptrail.llm.trees import fit_boosted, fit_forest
from tests.samples import table, collect_sorted_tuples


@pytest.mark.parametrize(("fit", "middle"), [(fit_boosted, 0.0), (fit_forest, 0.5)])
def test_sql_and_numpy_scores_match_and_generalize_to_holdout(spark, fit, middle):
    points = np.random.default_rng(0).uniform(-1, 1, (1200, 2))
    rows = [(x, y, bool(x * x + y * y < 0.5)) for x, y in points]
    schema = "x double, y double, label boolean"
    model = fit(table(spark, schema, rows[:900]), ["x", "y"], trees=5, depth=6)

    holdout = np.array(
        collect_sorted_tuples(
            table(spark, schema, rows[900:]).withColumn("score", model.column())
        )
    ).T
    assert model.scores(holdout[:2]) == pytest.approx(holdout[3])
    assert np.mean((holdout[3] > middle) == holdout[2]) > 0.9


def test_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both"):
        fit_forest(table(spark, "x double, label boolean", [(1.0, True)]), ["x"], 2, 2)
