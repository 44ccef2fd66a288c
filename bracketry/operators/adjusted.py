"""Team efficiency corrected for the opponents met.

A rating against a strong defence says more than the same one against a weak one. So each
league-season gets one regularised least-squares fit: a team-game's offensive rating is the
league's level plus what the team adds plus what the opponent's defence allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADJUSTED_SCHEMA = ("League string, Season int, TeamID bigint, Games bigint, AdjOff double, "
                   "AdjDef double, AdjNet double")
#: The fit ends when no team value can be further from the exact one.
TOLERANCE = 1e-9


def _fit(pairs):
    """Solve one league-season by conjugate gradients, given its (TeamID, OppTeamID, Met, Total).

    The level is always the mean of what the team values leave over. The penalty keeps every
    eigenvalue of the system at 1 or more, so the residual bounds the distance to the solution."""
    import numpy as np
    import pandas as pd

    teams, index = np.unique(np.concatenate([pairs["TeamID"], pairs["OppTeamID"]]),
                             return_inverse=True)
    n = len(teams)
    own, opponent = index[:len(pairs)], index[len(pairs):] + n
    met, total = pairs["Met"].to_numpy(float), pairs["Total"].to_numpy(float)
    games = np.bincount(own, met, n)

    def per_team(values):
        return np.bincount(own, values, 2 * n) + np.bincount(opponent, values, 2 * n)

    def system(x):
        both = x[own] + x[opponent]
        return per_team(met * (both - (met * both).sum() / met.sum())) + x

    x = np.zeros(2 * n)
    residual = per_team(total - met * total.sum() / met.sum())
    scale = np.tile(games, 2) + 1
    step = residual / scale
    size = residual @ step
    for _ in range(100 * n):
        if np.linalg.norm(residual) <= TOLERANCE:
            break
        moved = system(step)
        length = size / (step @ moved)
        x += length * step
        residual -= length * moved
        scaled = residual / scale
        size, before = residual @ scaled, size
        step = scaled + size / before * step
    level = (total.sum() - (met * (x[own] + x[opponent])).sum()) / met.sum()
    return pd.DataFrame({
        "League": pairs["League"].iloc[0], "Season": pairs["Season"].iloc[0], "TeamID": teams,
        "Games": games.astype("int64"), "AdjOff": level + x[:n], "AdjDef": level + x[n:],
        "AdjNet": x[:n] - x[n:]})


def opponent_adjusted(team_games: DataFrame) -> DataFrame:
    """Per team-season: games, offensive and defensive rating against an average opponent (lower
    is better in defence), and their difference.

    ``team_games`` has League, Season, TeamID, OppTeamID and OffRtg; rows without a rating are left
    out. Team-games are added up per pair of teams first, so the task that fits a league-season
    holds one row per pair that met, however many games there were."""
    pairs = (team_games.where("OffRtg is not null")
             .groupBy("League", "Season", "TeamID", "OppTeamID")
             .agg(F.count("*").alias("Met"), F.sum("OffRtg").alias("Total")))
    return pairs.groupBy("League", "Season").applyInPandas(_fit, ADJUSTED_SCHEMA)
