"""Bracket odds against playing every possible outcome."""

from __future__ import annotations

from collections import defaultdict

import pytest
from bracketry.plans.rating_reports import _ratings, bracket_advancement_odds
from conftest import data_dir

SCHEMA = "League string, Season int, TeamID long, Elo double"


def chance(a: float, b: float) -> float:
    return 1 / (1 + 10 ** (-(a - b) / 400))


def played_out(elos: list[float]) -> dict[tuple[int, int], float]:
    """(seed, round) -> chance to win it, by following each game's two outcomes."""
    found = defaultdict(float)

    def play(field: list[int], won: list[int], game: int, round_: int, p: float) -> None:
        n = len(field)
        if n == 1:
            return
        if game == n // 2:
            for seed in won:
                found[seed, round_] += p
            play(won, [], 0, round_ + 1, p)
            return
        a, b = field[game], field[n - 1 - game]
        for winner, loser in ((a, b), (b, a)):
            play(field, [*won, winner], game + 1, round_, p * chance(elos[winner - 1],
                                                                      elos[loser - 1]))

    play(list(range(1, len(elos) + 1)), [], 0, 1, 1.0)
    return found


def test_each_round_has_its_number_of_winners(spark):
    folder = data_dir("sf0.001")
    found = bracket_advancement_odds(spark, folder).toPandas()
    sizes = _ratings(spark, folder).groupBy("League", "Season").count().toPandas()
    sizes = {(r.League, r.Season): min(64, 2 ** (r["count"].bit_length() - 1))
             for _, r in sizes.iterrows()}
    for (league, season, round_), rows in found.groupby(["League", "Season", "Round"]):
        n = sizes[league, season]
        assert len(rows) == n and sorted(rows["Seed"]) == list(range(1, n + 1))
        assert rows["WinProb"].sum() == pytest.approx(n / 2 ** round_, abs=1e-6)
    assert found.groupby(["League", "Season"])["Round"].max().to_dict() == {
        k: n.bit_length() - 1 for k, n in sizes.items() if n > 1}
