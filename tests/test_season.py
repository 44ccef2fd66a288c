"""Team-season operators on hand-built team-games: ordering ties, schedule strength, medians."""

from __future__ import annotations

import pytest

from bracketry.operators.season import (consensus_rank, last_n_games, ranking_snapshot,
                                        recent_form, schedule_strength)

TG_DDL = ("League string, Season int, TeamID bigint, OppTeamID bigint, DayNum int, "
          "GameSeq bigint, Win int, ScoreDiff int, OffRtg double, DefRtg double, NetRtg double")


def team_games(spark, rows):
    """Made-up team-games built by each test."""
    return spark.createDataFrame(rows, TG_DDL)


def test_last_ten_puts_wins_before_losses_on_one_day(spark):
    # A loss then a win on day 1 (the loss recorded first), then wins on days 2-10.
    rows = [("M", 2020, 1, 9, 1, 1, 0, -3, 90.0, 95.0, -5.0),
            ("M", 2020, 1, 9, 1, 2, 1, 4, 100.0, 90.0, 10.0)]
    rows += [("M", 2020, 1, 9, d, 10 + d, 1, 5, 100.0, 95.0, 5.0) for d in range(2, 11)]
    form = recent_form(team_games(spark, rows)).first()
    assert form["Last10WinPct"] == pytest.approx(0.9)
    last = {r["GameSeq"]: r["Recency"] for r in last_n_games(team_games(spark, rows)).collect()}
    assert 1 in last and 2 not in last and last[1] == 10


def test_fewer_than_ten_games_keeps_all(spark):
    rows = [("W", 2021, 5, 6, d, d, d % 2, d, 100.0, 100.0, 0.0) for d in range(1, 5)]
    assert last_n_games(team_games(spark, rows)).count() == 4


def test_schedule_strength_example(spark):
    # A beats B twice, B beats C, C beats A.
    games = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A")]
    ids = {"A": 1, "B": 2, "C": 3}
    rows = []
    for i, (w, lo) in enumerate(games):
        rows.append(("M", 2020, ids[w], ids[lo], i, i, 1, 1, 1.0, 1.0, 0.0))
        rows.append(("M", 2020, ids[lo], ids[w], i, i, 0, -1, 1.0, 1.0, 0.0))
    sos = {r["TeamID"]: r["SOS_WinPct"] for r in schedule_strength(team_games(spark, rows))
           .collect()}
    assert sos[1] == pytest.approx(7 / 18)
    assert sos[2] == pytest.approx(11 / 18)
    assert sos[3] == pytest.approx(1 / 2)


RANK_DDL = "Season int, RankingDayNum int, SystemName string, TeamID bigint, OrdinalRank int"


def test_consensus_median_and_day(spark):
    rows = [(2020, 133, s, 1101, r) for s, r in zip("ABCDE", [1, 2, 3, 10, None])]
    rows += [(2020, 132, "A", 1102, 5)]
    ranks = spark.createDataFrame(rows, RANK_DDL)
    snap = ranking_snapshot(ranks)
    assert snap.count() == 5
    out = {r["TeamID"]: r for r in consensus_rank(snap).collect()}
    assert out[1101]["OrdinalMedianRank"] == pytest.approx(2.5)
    assert out[1101]["OrdinalMeanRank"] == pytest.approx(4.0)
    assert 1102 not in out


def test_all_null_ranks_give_null(spark):
    ranks = spark.createDataFrame([(2020, 133, "A", 1101, None)], RANK_DDL)
    r = consensus_rank(ranking_snapshot(ranks)).first()
    assert r["OrdinalMeanRank"] is None and r["OrdinalMedianRank"] is None


def test_rank_periods_reach_to_the_next_published_day(spark):
    from bracketry.operators.season import rank_periods
    rows = [(2020, 7, "A", 10, 5), (2020, 7, "A", 10, 3), (2020, 7, "A", 10, 3), (2020, 7, "A", 20, 8),
            (2020, 7, "A", 15, None), (2020, 7, "B", 12, 1)]
    ranks = spark.createDataFrame(
        rows, "Season int, TeamID long, SystemName string, RankingDayNum int, OrdinalRank int")
    found = sorted((r.SystemName, r.Rank, r.Since, r.Until) for r in rank_periods(ranks).collect())
    assert found == [("A", 3, 10, 20), ("A", 8, 20, 2 ** 31 - 1), ("B", 1, 12, 2 ** 31 - 1)]


def test_ranks_of_teams_keep_every_rank_of_those_that_play(spark):
    from bracketry.operators.season import ranks_of_teams
    games = spark.createDataFrame([(1, 2), (1, 2), (3, 1)], "WTeamID long, LTeamID long")
    ranks = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 30), (4, 40)],
                                  "TeamID long, OrdinalRank int")
    kept = ranks_of_teams(ranks, games).select("TeamID", "OrdinalRank").collect()
    assert sorted(tuple(r) for r in kept) == [(1, 10), (1, 10), (2, 20), (3, 30)]
