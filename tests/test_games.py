"""Per-game metrics on hand-built games: the worked box score and the edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from bracketry.operators.games import team_game_metrics, team_game_unpivot
from bracketry.sources.tables import SCHEMAS

DETAILED_DDL = ", ".join(f"`{c}` {t}" for c, t in SCHEMAS["regular_detailed"])
STATS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]


def game(spark, w: dict, lo: dict, wloc="N", wscore=80, lscore=70, seq=1):
    """One made-up detailed game between teams 1101 and 1102, built for these tests."""
    row = {"GameSeq": seq, "League": "M", "Season": 2020, "DayNum": 10, "WTeamID": 1101,
           "WScore": wscore, "LTeamID": 1102, "LScore": lscore, "WLoc": wloc, "NumOT": 0}
    row.update({f"W{s}": w.get(s, 0) for s in STATS})
    row.update({f"L{s}": lo.get(s, 0) for s in STATS})
    return spark.createDataFrame([Row(**row)], DETAILED_DDL)


def by_team(df):
    return {r["TeamID"]: r for r in df.collect()}


def test_worked_box_score(spark):
    w = dict(FGM=30, FGA=60, FGM3=6, FTM=14, FTA=20, OR=10, DR=25, TO=12)
    lo = dict(FGM=26, FGA=58, FGM3=6, FTM=12, FTA=16, OR=8, DR=22, TO=14)
    rows = by_team(team_game_metrics(game(spark, w, lo, wloc="H")))
    win, lose = rows[1101], rows[1102]
    assert win["Poss"] == pytest.approx(71.5) and lose["Poss"] == pytest.approx(71.6)
    assert win["AvgPoss"] == pytest.approx(71.55) == lose["AvgPoss"]
    assert win["eFG"] == pytest.approx(0.55) and lose["eFG"] == pytest.approx(0.5)
    assert win["TS"] == pytest.approx(0.581395, abs=1e-6)
    assert lose["TS"] == pytest.approx(0.538130, abs=1e-6)
    assert win["ORPct"] == pytest.approx(0.3125) and lose["ORPct"] == pytest.approx(0.242424,
                                                                                    abs=1e-6)
    assert win["DRPct"] == pytest.approx(0.757576, abs=1e-6)
    assert lose["DRPct"] == pytest.approx(0.6875)
    assert win["TOPct"] == pytest.approx(0.167715, abs=1e-6)
    assert lose["TOPct"] == pytest.approx(0.195667, abs=1e-6)
    assert win["FTRate"] == pytest.approx(0.333333, abs=1e-6)
    assert lose["FTRate"] == pytest.approx(0.275862, abs=1e-6)
    assert win["OffRtg"] == pytest.approx(111.809923, abs=1e-6)
    assert win["NetRtg"] == pytest.approx(13.976240, abs=1e-6)
    assert lose["NetRtg"] == pytest.approx(-13.976240, abs=1e-6)
    assert lose["OffRtg"] == pytest.approx(97.833683, abs=1e-6)
    assert (win["IsHome"], win["IsAway"], lose["IsHome"], lose["IsAway"]) == (1, 0, 0, 1)
    assert lose["Loc"] == "A" and win["ScoreDiff"] == 10 and lose["ScoreDiff"] == -10


def test_zero_denominators_give_null_not_errors(spark):
    rows = by_team(team_game_metrics(game(spark, {}, {}, wscore=2, lscore=0)))
    r = rows[1101]
    assert r["AvgPoss"] == 1.0 and r["TOPct"] == 0.0
    for c in ["eFG", "Opp_eFG", "TS", "FTRate", "ORPct", "DRPct"]:
        assert r[c] is None, c


def test_missing_count_nulls_possession_metrics_on_both_rows(spark):
    df = game(spark, dict(FGA=60), dict(FGA=58)).withColumn("WFGA", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("int"))
    for r in team_game_metrics(df).collect():
        assert r["AvgPoss"] is None and r["OffRtg"] is None and r["NetRtg"] is None


@pytest.mark.parametrize("wloc,loser_loc", [("X", None), (None, None), ("h", None),
                                            ("N", "N"), ("A", "H")])
def test_unknown_venue(spark, wloc, loser_loc):
    rows = by_team(team_game_metrics(game(spark, {}, {}, wloc=wloc)))
    assert rows[1102]["Loc"] == loser_loc
    if loser_loc is None:
        for r in rows.values():
            assert (r["IsHome"], r["IsAway"], r["IsNeutral"]) == (
                (0, 0, 0) if r["TeamID"] == 1102 or wloc != "N" else (0, 0, 1))


def test_unpivot_doubles_rows_and_net_ratings_cancel(spark):
    from bracketry.sources.tables import load_games
    from conftest import data_dir
    games = load_games(spark, data_dir("sf0.001"), "regular_detailed")
    tg = team_game_metrics(games)
    assert tg.count() == 2 * games.count()
    per_game = tg.groupBy("GameSeq", "TeamID", "OppTeamID").count()
    assert per_game.count() > 0
    sums = tg.groupBy("League", "GameSeq").agg({"NetRtg": "sum"}).collect()
    # Repeated rows double both sides, so sums still cancel.
    assert all(r[2] is None or abs(r[2]) < 1e-9 for r in sums)


def test_unpivot_of_compact_results(spark):
    from bracketry.sources.tables import load_games
    from conftest import data_dir
    games = load_games(spark, data_dir("sf0.001"), "regular_compact")
    tg = team_game_unpivot(games)
    assert "FGA" not in tg.columns
    assert tg.count() == 2 * games.count()
