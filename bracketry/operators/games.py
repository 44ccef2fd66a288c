"""Game-level operators: unpivot a game into two team-side rows and derive per-game metrics.

All of these are narrow (no shuffle): one scan of the detailed results feeds one projection
that both emits the two sides and computes every rate, so whole-stage codegen covers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import floor_at, flip_venue, ratio, venue_flag
from bracketry.sources.tables import BOX_STATS

# Columns copied unchanged to both team-side rows of a game.
GAME_KEYS = ["League", "GameSeq", "Season", "DayNum"]

# Weight of free-throw attempts in the possession estimate.
FREE_THROW_POSSESSION_WEIGHT = 0.475
# Weight of free-throw attempts in true-shooting attempts.
TRUE_SHOOTING_FTA_WEIGHT = 0.44


def team_game_unpivot(games: DataFrame) -> DataFrame:
    """Two rows per game, one from each team's side.

    Own values lose the ``W``/``L`` prefix, the other side's gain ``Opp``. ``Win`` is 1 for the
    winner's row. The loser's ``Loc`` swaps ``H`` and ``A``, keeps ``N`` and is NULL for any
    other value. Works on detailed results (with box counts) and on compact results.

    Each game row is emitted twice by exploding a two-element literal array, and every output
    column is its own ``CASE`` on the side flag, so column pruning still reaches the scan: a
    report that needs four counts reads only those counts.
    """
    has_box = "WFGA" in games.columns
    has_ot = "NumOT" in games.columns
    doubled = games.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("_winner"))
    winner = F.col("_winner")

    def own(stat: str) -> F.Column:
        return F.when(winner, F.col(f"W{stat}")).otherwise(F.col(f"L{stat}"))

    def opp(stat: str) -> F.Column:
        return F.when(winner, F.col(f"L{stat}")).otherwise(F.col(f"W{stat}"))

    cols = [F.col(c) for c in GAME_KEYS] + [
        own("TeamID").alias("TeamID"),
        opp("TeamID").alias("OppTeamID"),
        winner.cast("int").alias("Win"),
        own("Score").alias("Score"),
        opp("Score").alias("OppScore"),
        F.when(winner, F.col("WLoc")).otherwise(flip_venue("WLoc")).alias("Loc"),
    ]
    if has_ot:
        cols.append(F.col("NumOT"))
    if has_box:
        cols += [own(s).alias(s) for s in BOX_STATS]
        cols += [opp(s).alias(f"Opp{s}") for s in BOX_STATS]
    return doubled.select(*cols)


def game_context_flags(team_games: DataFrame) -> DataFrame:
    """``ScoreDiff`` and 0/1 ``IsHome``/``IsAway``/``IsNeutral`` from the team's venue."""
    return team_games.withColumns({
        "ScoreDiff": F.col("Score") - F.col("OppScore"),
        "IsHome": venue_flag("Loc", "H"),
        "IsAway": venue_flag("Loc", "A"),
        "IsNeutral": venue_flag("Loc", "N"),
    })


def _poss(prefix: str = "") -> F.Column:
    p = prefix
    return (F.col(f"{p}FGA") - F.col(f"{p}OR") + F.col(f"{p}TO")
            + F.lit(FREE_THROW_POSSESSION_WEIGHT) * F.col(f"{p}FTA"))


def possessions(team_games: DataFrame) -> DataFrame:
    """``Poss`` and ``OppPoss`` (FGA - OR + TO + 0.475 FTA) and their mean floored at 1."""
    df = team_games.withColumns({"Poss": _poss().cast("double"),
                                 "OppPoss": _poss("Opp").cast("double")})
    return df.withColumn("AvgPoss", floor_at((F.col("Poss") + F.col("OppPoss")) / 2.0, 1.0))


def shooting_rates(team_games: DataFrame) -> DataFrame:
    """``eFG``, ``Opp_eFG``, ``TS`` and ``FTRate``; NULL on a zero denominator."""
    return team_games.withColumns({
        "eFG": ratio(F.col("FGM") + 0.5 * F.col("FGM3"), "FGA"),
        "Opp_eFG": ratio(F.col("OppFGM") + 0.5 * F.col("OppFGM3"), "OppFGA"),
        "TS": ratio("Score", 2.0 * (F.col("FGA") + TRUE_SHOOTING_FTA_WEIGHT * F.col("FTA"))),
        "FTRate": ratio("FTA", "FGA"),
    })


def rebound_turnover_rates(team_games: DataFrame) -> DataFrame:
    """``ORPct``, ``DRPct`` (NULL on zero) and ``TOPct`` = turnovers per possession.

    Needs ``AvgPoss`` (see :func:`possessions`).
    """
    return team_games.withColumns({
        "ORPct": ratio("OR", F.col("OR") + F.col("OppDR")),
        "DRPct": ratio("DR", F.col("DR") + F.col("OppOR")),
        "TOPct": ratio("TO", "AvgPoss"),
    })


def efficiency_ratings(team_games: DataFrame) -> DataFrame:
    """Points scored (``OffRtg``) and allowed (``DefRtg``) per 100 possessions, and ``NetRtg``.

    Needs ``AvgPoss`` (see :func:`possessions`).
    """
    df = team_games.withColumns({
        "OffRtg": 100.0 * F.col("Score") / F.col("AvgPoss"),
        "DefRtg": 100.0 * F.col("OppScore") / F.col("AvgPoss"),
    })
    return df.withColumn("NetRtg", F.col("OffRtg") - F.col("DefRtg"))


def team_game_metrics(detailed_games: DataFrame) -> DataFrame:
    """Valid detailed games to team-side rows carrying every per-game metric."""
    return (team_game_unpivot(detailed_games)
            .transform(game_context_flags)
            .transform(possessions)
            .transform(shooting_rates)
            .transform(rebound_turnover_rates)
            .transform(efficiency_ratings))
