"""Cross-validated forests: chosen settings, held-out error and predictions."""

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.plans import models


def test_best_params_come_from_the_grid(spark, sf_small):
    for model in ("world", "state"):
        params = dict(models.forest_best_params(spark, sf_small, model).collect())
        assert params["numTrees"] == "10" and params["seed"] == "10"
        assert params["impurity"] == "variance"
        assert params["maxDepth"] in {"10", "20"}
        assert params["maxBins"] in {"10", "100", "300"}


def test_world_forest_beats_the_mean(spark, sf_small):
    rmse = dict(models.forest_world_rmse(spark, sf_small).collect())
    baseline = models.forest_baseline_rmse(spark, sf_small, "world").first()["rmse"]
    assert math.isclose(rmse["mse"], rmse["rmse"] ** 2, rel_tol=1e-9)
    assert rmse["rmse"] < baseline


def test_predictions_cover_every_test_row(spark, sf_small):
    for model, predict in (("world", models.forest_world_predict),
                           ("state", models.forest_state_predict)):
        frame = models.fit_model(spark, sf_small, model)[1]
        pred = predict(spark, sf_small)
        assert pred.count() == frame.where(F.col("split") == "test").count()
        assert pred.where(F.col("prediction").isNull()).count() == 0


class FitsTogether:
    """Predicts its setting times its training rows, once ten fits have begun."""

    def __init__(self):
        self.begun = threading.Barrier(10)

    def fit(self, data, setting):
        self.begun.wait(timeout=60)
        model = FitsTogether()
        model.value = float(setting["size"] * data.count())
        return model

    def transform(self, data):
        return data.withColumn("prediction", F.lit(self.value))
