"""The feature table of a small season made up here, with every joined part worked out by hand."""

from __future__ import annotations

import math

import pytest

from bracketry.plans.features import FEATURE_COLUMNS, build_team_features
from bracketry.sources.tables import BOX_STATS, SCHEMAS, ddl

#: Attempts, offensive rebounds, turnovers and free throws that make 50 possessions on either side.
BOX = {"FGA": 50, "OR": 10, "TO": 10, "FTA": 0, "FGM": 20, "FGM3": 10, "DR": 30}


def game(seq, day, winner, loser, points, against, where):
    row = {"GameSeq": seq, "League": "M", "Season": 2010, "DayNum": day, "WTeamID": winner,
           "WScore": points, "LTeamID": loser, "LScore": against, "WLoc": where, "NumOT": 0}
    return row | {f"{side}{c}": BOX.get(c, 1) for side in "WL" for c in BOX_STATS}


def test_every_part_joins_its_own_team_season(spark):
    games = [game(1, 10, 1, 2, 60, 50, "H"), game(2, 11, 2, 3, 70, 50, "A"),
             game(3, 12, 1, 3, 55, 54, "N")]
    detailed = spark.createDataFrame([tuple(g[c] for c, _ in SCHEMAS["regular_detailed"])
                                      for g in games], ddl("regular_detailed"))
    # Team 4 has no box score, so its compact game moves ratings but gives it no row.
    compact = spark.createDataFrame(
        [tuple(g[c] for c, _ in SCHEMAS["regular_compact"])
         for g in [*games, game(4, 9, 4, 3, 61, 60, "N")]], ddl("regular_compact"))
    ranks = spark.createDataFrame(
        [(2010, 133, "A", 1, 3), (2010, 133, "B", 1, 8), (2010, 133, "C", 1, 4),
         (2010, 132, "A", 1, 90), (2009, 133, "A", 1, 90), (2010, 133, "A", 3, 2)],
        ddl("ordinal_ranks"))
    table = build_team_features(detailed, compact, ranks)
    assert table.columns == ["League", "Season", "TeamID", *FEATURE_COLUMNS]
    rows = {r.TeamID: r for r in table.collect()}
    assert set(rows) == {1, 2, 3}

    elo = dict.fromkeys((1, 2, 3, 4), 1500.0)
    for winner, loser, margin, home in ((4, 3, 1, 0), (1, 2, 10, 70), (2, 3, 20, -70), (1, 3, 1, 0)):
        gap = elo[winner] - elo[loser]
        change = 20 * math.log(margin + 1) * 2.2 / (0.001 * gap + 2.2) * (
            1 - 1 / (1 + 10 ** (-(gap + home) / 400)))
        elo[winner] += change
        elo[loser] -= change

    want = {
        1: {"Games": 2, "Wins": 2, "Losses": 0, "WinPct": 1, "AvgScore": 57.5, "AvgOppScore": 52,
            "MedianMargin": 5.5, "AvgPoss": 50, "OffRtg": 115, "DefRtg": 104, "HomeRate": .5,
            "Last10WinPct": 1, "Last10NetRtg": 11, "SOS_WinPct": .25, "OrdinalMeanRank": 5,
            "OrdinalMedianRank": 4},
        2: {"Games": 2, "Wins": 1, "Losses": 1, "WinPct": .5, "AvgMargin": 5, "AwayRate": 1,
            "eFG": .5, "ORPct": .25, "TOPct": .2, "Last10Margin": 5, "SOS_WinPct": .5,
            "OrdinalMeanRank": None},
        3: {"Games": 2, "Wins": 0, "HomeRate": .5, "NeutralRate": .5, "Last10OffRtg": 104,
            "SOS_WinPct": .75, "OrdinalMeanRank": 2, "OrdinalMedianRank": 2}}
    for team, values in want.items():
        for name, value in (values | {"Elo": elo[team]}).items():
            assert rows[team][name] == (value if value is None else pytest.approx(value)), name
