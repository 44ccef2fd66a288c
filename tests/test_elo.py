"""Elo: the worked example, its laws, and agreement with a plain sequential fold."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from bracketry.operators.elo import EloConfig, elo_game_trajectory, elo_ratings
from bracketry.sources.tables import load_games
from conftest import data_dir

DDL = ("League string, Season int, DayNum int, GameSeq bigint, WTeamID bigint, "
       "LTeamID bigint, WScore int, LScore int, WLoc string")
# Made-up games for the tests: three teams, one game a day.
EXAMPLE = [("M", 2020, 1, 1, 1101, 1102, 70, 60, "H"),
           ("M", 2020, 2, 2, 1103, 1101, 65, 60, "A"),
           ("M", 2020, 3, 3, 1102, 1103, 61, 60, "N")]
EXPECTED = {1101: 1496.594744, 1102: 1488.700327, 1103: 1514.704928}


def ratings(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    return {(r["Season"], r["TeamID"]): r["Elo"] for r in elo_ratings(df).collect()}


def test_worked_example(spark):
    got = ratings(spark, EXAMPLE)
    for team, elo in EXPECTED.items():
        assert got[(2020, team)] == pytest.approx(elo, abs=1e-6)


def test_season_reset(spark):
    rows = EXAMPLE + [(lg, s + 1, d, q + 10, w, lo, ws, ls, loc)
                      for lg, s, d, q, w, lo, ws, ls, loc in EXAMPLE]
    got = ratings(spark, rows)
    for team, elo in EXPECTED.items():
        assert got[(2021, team)] == pytest.approx(elo, abs=1e-6)


def test_same_day_order_follows_game_seq(spark):
    same_day = [(lg, s, 1, q, w, lo, ws, ls, loc) for lg, s, _, q, w, lo, ws, ls, loc in EXAMPLE]
    random.Random(3).shuffle(same_day)
    got = ratings(spark, same_day)
    for team, elo in EXPECTED.items():
        assert got[(2020, team)] == pytest.approx(elo, abs=1e-6)


def test_single_game_venues(spark):
    for loc, delta in [("N", 23.978953), ("A", 28.745815)]:
        got = ratings(spark, [("M", 2020, 1, 1, 1101, 1102, 70, 60, loc)])
        assert got[(2020, 1101)] == pytest.approx(1500 + delta, abs=1e-6)


def brute_force(rows, cfg=EloConfig()):
    seasons = defaultdict(list)
    for r in rows:
        seasons[(r["League"], r["Season"])].append(r)
    out = {}
    for key, games in seasons.items():
        games.sort(key=lambda g: (g["DayNum"], g["GameSeq"]))
        rating = {}
        for g in games:
            rw = rating.get(g["WTeamID"], cfg.base)
            rl = rating.get(g["LTeamID"], cfg.base)
            h = cfg.hfa if g["WLoc"] == "H" else (-cfg.hfa if g["WLoc"] == "A" else 0.0)
            e = 1 / (1 + 10 ** (-(rw + h - rl) / cfg.scale))
            m = math.log(abs(g["WScore"] - g["LScore"]) + 1) * 2.2 / (0.001 * (rw - rl) + 2.2)
            d = cfg.k * m * (1 - e)
            rating[g["WTeamID"]] = rw + d
            rating[g["LTeamID"]] = rl - d
        for team, elo in rating.items():
            out[(*key, team)] = elo
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sequential_fold_and_laws(spark, scale):
    games = load_games(spark, data_dir(scale), "regular_compact")
    expected = brute_force(games.collect())
    got = {(r["League"], r["Season"], r["TeamID"]): r["Elo"]
           for r in elo_ratings(games).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-7)
    # Ratings of a league-season average to the base rating.
    sums = defaultdict(list)
    for (lg, s, _), v in got.items():
        sums[(lg, s)].append(v)
    for vals in sums.values():
        assert sum(vals) / len(vals) == pytest.approx(1500.0, abs=1e-6)
    # Repartitioning the input changes nothing.
    shuffled = {(r["League"], r["Season"], r["TeamID"]): r["Elo"]
                for r in elo_ratings(games.repartition(7)).collect()}
    assert all(shuffled[k] == pytest.approx(v, abs=1e-9) for k, v in got.items())


def test_trajectory_chains(spark):
    games = load_games(spark, data_dir("sf0.001"), "regular_compact")
    traj = sorted(elo_game_trajectory(games).collect(),
                  key=lambda r: (r["League"], r["Season"], r["DayNum"], r["GameSeq"]))
    last = {}
    for r in traj:
        key = (r["League"], r["Season"])
        for team, before, sign in [(r["WTeamID"], r["WEloBefore"], 1),
                                   (r["LTeamID"], r["LEloBefore"], -1)]:
            prev = last.get((*key, team))
            assert before == pytest.approx(prev if prev is not None else 1500.0, abs=1e-7)
        last[(*key, r["WTeamID"])] = r["WEloBefore"] + r["Delta"]
        last[(*key, r["LTeamID"])] = r["LEloBefore"] - r["Delta"]
    final = {(r["League"], r["Season"], r["TeamID"]): r["Elo"]
             for r in elo_ratings(games).collect()}
    for k, v in last.items():
        assert final[k] == pytest.approx(v, abs=1e-7)
