"""Held-out quality of the two models trained on the register's rows."""

from __future__ import annotations

import pytest

from recordprep.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_borough_model_holdout_accuracy(spark, folder):
    from tests.conftest import data_root

    quality = jobs.borough_model_quality(spark, str(data_root() / folder))
    assert quality["holdout_accuracy"] >= 0.9


def test_typology_of_held_out_survey_rows(spark, sf001):
    quality = jobs.typology_model_quality(spark, sf001)
    assert quality["test_accuracy"] >= 0.5
    assert quality["test_accuracy"] > quality["majority_rate"]


def test_predictions_cover_targets(spark, sf001):
    preds = jobs.borough_from_position(spark, sf001)
    assert preds.columns == ["file_id", "line_no", "predicted_district_id"]
    assert preds.where("predicted_district_id is null").count() == 0
    typ = jobs.typology_classifier(spark, sf001)
    assert typ.columns == ["survey_id", "building_id", "predicted", "in_test"]
    assert typ.groupBy("survey_id", "building_id").count().where("count > 1").count() == 0
    assert typ.where("predicted IS NULL OR (survey_id IS NULL) = (building_id IS NULL)").count() == 0
