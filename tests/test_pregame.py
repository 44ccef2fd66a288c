"""Pregame rows know nothing of the day of the game or later."""

from __future__ import annotations

from pyspark.sql import functions as F

from bracketry.plans.model_reports import pregame_matchups
from bracketry.sources.tables import read_table, table_path
from conftest import data_dir


def test_a_changed_game_changes_later_days_only(spark, scratch_dir):
    folder = data_dir("sf0.001")
    games = read_table(spark, folder, "regular_detailed")
    one = games.where("League = 'M' and DayNum between 40 and 60 and WFGA > 0").orderBy(
        "Season", "DayNum", "GameSeq").first()
    hit = F.col("GameSeq") == one.GameSeq
    # Made up for the test: the same game with another score.
    games.withColumn("WScore", F.when(hit, F.col("WScore") + 30).otherwise(F.col("WScore"))).write \
        .parquet(table_path(scratch_dir, "regular_detailed"))
    before = set(map(tuple, pregame_matchups(spark, folder).collect()))
    after = set(map(tuple, pregame_matchups(spark, scratch_dir).collect()))
    changed = before ^ after
    assert changed
    for league, season, day, _, *rest in changed:
        assert (league, season) == (one.League, one.Season) and day > one.DayNum
        assert {one.WTeamID, one.LTeamID} & set(rest[:2])
