"""Elo across seasons and conference strength, on small tables made up here."""

from __future__ import annotations

import os

import pytest

from bracketry.plans.rating_reports import conference_strength, elo_season_carryover
from bracketry.sources.tables import conform

GAMES = ("GameSeq long, League string, Season int, DayNum int, WTeamID long, LTeamID long, "
         "WScore int, LScore int, WLoc string, NumOT int")


@pytest.fixture
def folder(spark, scratch_dir):
    games = [(1, "M", 2001, 10, 1101, 1102, 70, 60, "H", 0),
             (2, "M", 2001, 11, 1103, 1101, 65, 60, "A", 0),
             (3, "M", 2002, 9, 1102, 1101, 61, 60, "N", 0),
             (4, "M", 2002, None, 1102, 1101, 61, 60, "N", 0)]
    members = [("M", 2001, 1101, "east"), ("M", 2001, 1101, "east"), ("M", 2001, 1102, "east"),
               ("M", 2001, 1103, None), ("M", 2002, 1101, "east"), ("M", 2002, 1102, "west"),
               ("M", 2002, 1109, "idle")]
    spark.createDataFrame(games, GAMES).write.parquet(
        os.path.join(scratch_dir, "regular_compact.parquet"))
    conform(spark.createDataFrame(
        members, "League string, Season int, TeamID long, ConfAbbrev string"),
        "team_conferences").write.parquet(os.path.join(scratch_dir, "team_conferences.parquet"))
    return scratch_dir


def test_seasons_start_from_the_last_rating(spark, folder):
    rows = {(r.Season, r.TeamID): (r.StartElo, r.Elo)
            for r in elo_season_carryover(spark, folder).collect()}
    assert rows[2001, 1103][0] == 1500.0 and len(rows) == 5
    assert rows[2002, 1101] == pytest.approx((1497.446058, 1490.239329), abs=1e-6)
    assert rows[2002, 1102] == pytest.approx((1485.590932, 1492.797661), abs=1e-6)


def test_conferences_count_outside_games_only(spark, folder):
    rows = {(r.Season, r.ConfAbbrev): (r.Teams, r.NonConfGames, r.NonConfWinShare)
            for r in conference_strength(spark, folder).collect()}
    assert rows == {(2001, "east"): (2, 1, 0.0), (2002, "east"): (1, 1, 0.0),
                    (2002, "west"): (1, 1, 1.0)}
