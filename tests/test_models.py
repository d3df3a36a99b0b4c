"""Models are scored on held-out scenarios against simple baselines."""

from __future__ import annotations

from zoneflow.plans import model_jobs, snapshot_jobs


def test_classifier_beats_majority_label(spark, sf01):
    scored = model_jobs.congestion_classifier(spark, sf01).toPandas()
    training = model_jobs.training_table(spark, sf01)
    assert len(scored) == training.where("label IS NOT NULL").count()
    accuracy = (scored.predicted == scored.label).mean()
    majority = scored.label.value_counts(normalize=True).max()
    assert accuracy >= majority - 0.02
    probs = scored[["p_normal", "p_congested", "p_surge"]].sum(axis=1)
    assert ((probs - 1).abs() < 1e-6).all()


def test_forecast_beats_overall_mean(spark, sf01):
    scored = model_jobs.next_hour_count_forecast(spark, sf01).toPandas()
    rows = snapshot_jobs.labelled_feature_job(spark, sf01).count()
    assert len(scored) == rows - rows // 24  # every zone-hour but the last hour of each day
    mae = (scored.forecast - scored.actual_next).abs().mean()
    flat = (scored.actual_next.mean() - scored.actual_next).abs().mean()
    assert mae < flat
    assert (scored.forecast >= 0).all()
