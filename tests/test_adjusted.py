"""Opponent-adjusted efficiency against a dense least-squares solution."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from bracketry.operators.adjusted import opponent_adjusted
from bracketry.plans.team_reports import opponent_adjusted_efficiency
from conftest import data_dir

COUNTS = ["FGA", "OR", "TO", "FTA"]


def dense(sides: list[tuple[int, int, float]]) -> dict[int, tuple[int, float, float, float]]:
    """Team -> (games, offence, defence, net) for (team, opponent, rating) rows."""
    teams = sorted({t for a, b, _ in sides for t in (a, b)})
    place = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    rows = np.zeros((len(sides) + 2 * n, 2 * n + 1))
    for row, (team, opponent, _) in zip(rows, sides):
        row[[place[team], n + place[opponent], 2 * n]] = 1
    rows[len(sides):, :2 * n] = np.eye(2 * n)  # the penalty
    ratings = [r for *_, r in sides] + [0.0] * 2 * n
    x = np.linalg.lstsq(rows, np.array(ratings), rcond=None)[0]
    return {t: (sum(a == t for a, *_ in sides), x[2 * n] + x[k], x[2 * n] + x[n + k],
                x[k] - x[n + k]) for t, k in place.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_a_dense_solution(spark, scale):
    folder = data_dir(scale)
    sides = defaultdict(list)
    for g in spark.read.parquet(f"{folder}/regular_detailed.parquet").collect():
        needed = [g.Season, g.DayNum, g.WTeamID, g.LTeamID, g.WScore, g.LScore,
                  *[g[side + c] for side in "WL" for c in COUNTS]]
        if None in needed or g.WFGA == g.LFGA == 0:
            continue
        possessions = max(1, sum(g[s + "FGA"] - g[s + "OR"] + g[s + "TO"] + 0.475 * g[s + "FTA"]
                                 for s in "WL") / 2)
        sides[g.League, g.Season] += [
            (g.WTeamID, g.LTeamID, 100 * g.WScore / possessions),
            (g.LTeamID, g.WTeamID, 100 * g.LScore / possessions)]
    found = defaultdict(dict)
    for r in opponent_adjusted_efficiency(spark, folder).collect():
        found[r.League, r.Season][r.TeamID] = (r.Games, r.AdjOff, r.AdjDef, r.AdjNet)
    assert found.keys() == sides.keys()
    for season in sorted(sides)[::7]:
        want = dense(sides[season])
        assert found[season].keys() == want.keys()
        assert all(np.allclose(found[season][t], want[t], rtol=0, atol=1e-6) for t in want)
    for teams in found.values():  # offence and defence have the same mean
        assert abs(sum(off - defence for _, off, defence, _ in teams.values())) < 1e-5


def test_one_sided_schedules_and_lone_pairs(spark):
    """Made-up games: two groups that never meet, a team met a thousand times, a missing rating."""
    sides = [(1, 2, 110.0), (2, 1, 90.0), (7, 8, 130.0), (8, 7, 70.0), (8, 9, 100.0), (9, 8, 101.0)]
    sides += [(1, 3, 100.0 + k % 5) for k in range(1000)] + [(3, 1, 95.0)] * 1000
    rows = [("M", 2001, *s) for s in sides] + [("M", 2001, 1, 9, None), ("W", 2001, 5, 6, 100.0)]
    found = opponent_adjusted(spark.createDataFrame(
        rows, "League string, Season int, TeamID long, OppTeamID long, OffRtg double")).collect()
    men = {r.TeamID: (r.Games, r.AdjOff, r.AdjDef, r.AdjNet) for r in found if r.League == "M"}
    want = dense(sides)
    assert men.keys() == want.keys()
    assert all(np.allclose(men[t], want[t], rtol=0, atol=1e-7) for t in want)
    assert {(r.TeamID, r.Games, round(r.AdjOff, 6)) for r in found if r.League == "W"} == {
        (5, 1, 100.0), (6, 0, 100.0)}
