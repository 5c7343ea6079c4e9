"""Models beat their trivial baselines on held-out rows."""

from __future__ import annotations

from quarry.operators.cleaning import cleaned_trips
from quarry.plans import models
from quarry.sources.tables import TableFolder, read_table


def test_tip_model_beats_mean(spark, folder):
    _, metrics = models.tip_amount_model(cleaned_trips(read_table(spark, folder, "taxi_trips_raw")), max_iter=10)
    m = metrics.first()
    assert m.test_rows > 0 and m.rmse < m.baseline_rmse


def test_late_model_beats_majority(spark, folder):
    _, metrics = models.late_delivery_model(TableFolder(spark, folder), max_iter=20)
    m = metrics.first()
    assert m.test_rows > 0 and m.accuracy > m.majority_accuracy and m.auc > 0.5
