"""Model pieces: the median imputer, clipping, Brier, and a small end-to-end forecast.

The end-to-end case uses 15 trees to keep the suite fast; the checks (one
prediction per request, bounds, sort order) do not depend on the number of trees.
"""

from __future__ import annotations

import csv
import glob
import os

import pytest


def test_requests_of_a_league_without_a_model_stop_the_run(spark):
    from bracketry.plans.forecast import LeagueFit, score_requests
    requests = spark.createDataFrame([("2026_3101_3102", "W", 2026, 3101, 3102)],
                                     "ID string, League string, Season int, Team1 long, Team2 long")
    with pytest.raises(ValueError, match="2026_3101_3102"):
        score_requests({"W": LeagueFit("W", None)}, requests)


def test_prediction_file_is_sorted_in_its_one_task(spark, scratch_dir):
    from bracketry.sources.tables import read_predictions, write_predictions
    ids = [f"2026_{a}_{a + 7}" for a in range(1100, 1400)]
    shuffled = spark.createDataFrame([(i, 0.5) for i in reversed(ids)],
                                     "ID string, Pred double").repartition(7)
    write_predictions(shuffled, os.path.join(scratch_dir, "preds"))
    assert [r.ID for r in read_predictions(spark, os.path.join(scratch_dir, "preds")).collect()] == ids
