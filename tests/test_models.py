"""Models learn, reload and score held-out points."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from usagekit.plans import models
from usagekit.sources.tables import read_table


def _majority_share(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("job", [models.binary_logistic, models.decision_tree_classifier, models.forest_classifier])
def test_binary_models_beat_majority(spark, sf001, job):
    out = job(spark, sf001)
    acc = out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _majority_share(out, "label") + 0.05


def test_multiclass_beats_majority(spark, sf001):
    out = models.multiclass_logistic(spark, sf001)
    acc = out.agg(F.avg((F.col("class_label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _majority_share(out, "class_label") + 0.05


def test_forest_regressor_beats_variance(spark, sf001):
    out = models.forest_regressor(spark, sf001)
    mse, var = out.agg(F.avg((F.col("score") - F.col("label")) ** 2), F.var_pop("label")).first()
    assert mse < var


def test_saved_model_same_predictions(spark, sf001):
    out = models.saved_model_scoring(spark, sf001)
    assert out.where("prediction_saved <> prediction_loaded").count() == 0


def test_ensemble_votes_beat_majority(spark, sf001):
    out = models.direction_ensemble(spark, sf001).cache()
    voted = out.where("vote <> 0")
    hits = voted.where("(label = 1 AND vote = 1) OR (label = 0 AND vote = -1)").count()
    assert voted.count() > 0 and hits / voted.count() > _majority_share(out, "label")


def test_pca_variances_descend(spark, sf001):
    pc = models.pca_projection(spark, sf001)
    var = pc.select(*[F.var_samp(F.col("pc")[k]).alias(f"v{k}") for k in range(5)]).first()
    assert list(var) == sorted(var, reverse=True)


def test_standardized_moments(spark, sf001):
    sc = models.standardize_features(spark, sf001)
    row = sc.select(F.avg(F.col("scaled")[5]).alias("m"), F.stddev_samp(F.col("scaled")[5]).alias("s")).first()
    assert row.m == pytest.approx(0.0, abs=1e-9) and row.s == pytest.approx(1.0, abs=1e-9)


def _leaf(lines, point):
    """Follow a printed tree to the prediction for a point; consumes ``lines``."""
    line = lines.pop(0)
    if line.startswith("Predict: "):
        return float(line[9:])
    feature, test, value = re.fullmatch(r"If \(feature (\d+) (in|<=) (.+)\)", line).groups()
    x = point[int(feature)]
    holds = x in map(float, value.strip("{}").split(",")) if test == "in" else x <= float(value)
    assert (test == "in") == (int(feature) < 4)
    first = _leaf(lines, point)
    assert lines.pop(0).startswith(f"Else (feature {feature} ")
    second = _leaf(lines, point)
    return first if holds else second


def test_printed_tree_predicts_like_the_tree(spark, sf001):
    rows = models.decision_tree_text(spark, sf001).orderBy("line_no").collect()
    lines = [r.line.strip() for r in rows]
    lines = lines[next(k for k, line in enumerate(lines) if line.startswith(("If ", "Predict"))):]
    points = {r.point_id: r.features for r in read_table(spark, sf001, "labelled_points").select("point_id", "features").collect()}
    predicted = models.decision_tree_classifier(spark, sf001).collect()
    assert len(predicted) > 50
    assert all(_leaf(list(lines), points[r.point_id]) == r.prediction for r in predicted)
