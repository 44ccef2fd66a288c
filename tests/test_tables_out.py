"""Written outputs: the quarantine split and the persisted feature table."""

from __future__ import annotations

import os

from bracketry.plans.features import FEATURE_COLUMNS, team_feature_table
from bracketry.sources.tables import load_games
from conftest import data_dir


def test_feature_table_shape(spark, scratch_dir):
    folder = data_dir("sf0.001")
    feats = team_feature_table(spark, folder, os.path.join(scratch_dir, "features"))
    assert feats.columns == ["League", "Season", "TeamID", *FEATURE_COLUMNS]
    assert len(FEATURE_COLUMNS) == 37
    detailed = load_games(spark, folder, "regular_detailed")
    keys = (detailed.selectExpr("League", "Season", "WTeamID AS TeamID")
            .union(detailed.selectExpr("League", "Season", "LTeamID AS TeamID")).distinct())
    distinct_rows = feats.select("League", "Season", "TeamID").distinct().count()
    assert feats.count() == keys.count() == distinct_rows
    women = feats.filter("League = 'W'")
    assert women.filter("OrdinalMeanRank IS NOT NULL").count() == 0
