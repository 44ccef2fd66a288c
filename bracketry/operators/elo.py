"""Margin-aware Elo ratings, folded over each league-season's games in day order.

A game reads the two ratings that earlier games of the same league-season wrote, so the fold
is sequential within a league-season and no window or per-team partition can express it.
Ratings reset every season, so league-seasons are independent and run in parallel.

Plan: project the six needed columns, hash-partition by (League, Season), sort within each
partition by (League, Season, DayNum, GameSeq), then stream the sorted rows through
``mapInPandas``. The Python state is one dict of team ratings for the league-season being
folded, so memory is bounded by the number of teams in a league-season, not by its games;
rows are never gathered into one pandas frame per group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EloConfig:
    """Parameters of the rating update (defaults are the standard tournament settings)."""

    k: float = 20.0          # update size
    base: float = 1500.0     # every team's rating at the start of each season
    hfa: float = 70.0        # home advantage added to the home team's rating in the expectation
    scale: float = 400.0     # logistic scale of the expectation


BY_DAY_SCHEMA = "League string, Season int, DayNum int, TeamID bigint, Elo double"
FINAL_SCHEMA = "League string, Season int, TeamID bigint, Elo double"
TRAJECTORY_SCHEMA = ("League string, Season int, DayNum int, GameSeq bigint, WTeamID bigint, "
                     "LTeamID bigint, WEloBefore double, LEloBefore double, Delta double")


def _slim_games(games: DataFrame) -> DataFrame:
    venue = F.when(F.col("WLoc") == "H", F.lit(1)).when(F.col("WLoc") == "A", F.lit(-1))
    return games.select(
        "League", "Season", "DayNum", "GameSeq", "WTeamID", "LTeamID",
        (F.col("WScore") - F.col("LScore")).cast("double").alias("Margin"),
        F.coalesce(venue, F.lit(0)).cast("int").alias("Venue"),
    )


def _ordered_games(games: DataFrame) -> DataFrame:
    """The fold's input: only the needed columns, partitioned by league-season and sorted."""
    return (_slim_games(games).repartition("League", "Season")
            .sortWithinPartitions("League", "Season", "DayNum", "GameSeq"))


def _change(cfg: EloConfig):
    """What a game adds to the winner's rating and takes from the loser's."""
    # A closure, so that executors need nothing but pandas to run the folds.
    k, hfa, scale = cfg.k, cfg.hfa, cfg.scale

    def change(winner: float, loser: float, margin: float, venue: int) -> float:
        from math import log

        expect = 1.0 / (1.0 + 10.0 ** (-(winner + hfa * venue - loser) / scale))
        weight = log(abs(margin) + 1.0) * 2.2 / (0.001 * (winner - loser) + 2.2)
        return k * weight * (1.0 - expect)

    return change


def elo_by_day(games: DataFrame, known: DataFrame, config: EloConfig = EloConfig()) -> DataFrame:
    """Ratings at the end of every day that a team played: (League, Season, DayNum, TeamID, Elo).

    ``known`` holds the ratings (League, Season, TeamID, Elo) that the league-seasons' first games in
    ``games`` start from; other teams start at the base. So a season can be taken up again at
    any day, given the ratings before it."""
    base, change = config.base, _change(config)

    def fold(batches):
        import pandas as pd

        day = None  # League, Season, DayNum
        ratings: dict = {}
        played: set = set()

        def day_rows():
            return [(*day, team, ratings[team]) for team in played]

        for pdf in batches:
            done = []
            for *now, w, l, margin, venue, start in zip(*(pdf[c].tolist() for c in (
                    "League", "Season", "DayNum", "WTeamID", "LTeamID", "Margin", "Venue", "Start"))):
                if now != day:
                    done += day_rows()
                    if day is None or now[:2] != day[:2]:
                        ratings = {}
                    day, played = now, set()
                if start:
                    ratings[w] = margin
                    continue
                winner, loser = ratings.get(w, base), ratings.get(l, base)
                delta = change(winner, loser, margin, venue)
                ratings[w], ratings[l] = winner + delta, loser - delta
                played |= {w, l}
            if done:
                yield pd.DataFrame(done, columns=["League", "Season", "DayNum", "TeamID", "Elo"])
        if played:
            yield pd.DataFrame(day_rows(), columns=["League", "Season", "DayNum", "TeamID", "Elo"])

    starts = known.select(
        "League", "Season", F.lit(-1).alias("DayNum"), F.lit(0).cast("long").alias("GameSeq"),
        F.col("TeamID").alias("WTeamID"), F.col("TeamID").alias("LTeamID"),
        F.col("Elo").alias("Margin"), F.lit(0).alias("Venue"), F.lit(True).alias("Start"))
    rows = _slim_games(games).withColumn("Start", F.lit(False)).unionByName(starts)
    ordered = rows.repartition("League", "Season").sortWithinPartitions(
        "League", "Season", F.desc("Start"), "DayNum", "GameSeq")
    return ordered.mapInPandas(fold, BY_DAY_SCHEMA)


def elo_with_carryover(games: DataFrame, keep: float = 0.75,
                       config: EloConfig = EloConfig()) -> DataFrame:
    """Ratings that outlive the season: (League, Season, TeamID, StartElo, Elo).

    A team starts at the base, or at its last rating with the distance to the base cut to
    ``keep``. Takes the games of :func:`elo_ratings`; a league's seasons depend on each other, so
    one task folds a league, with memory for its teams only."""
    base, change = config.base, _change(config)

    def fold(batches):
        import pandas as pd

        names = ["League", "Season", "TeamID", "StartElo", "Elo"]
        league = season = None
        last: dict = {}
        now: dict = {}  # TeamID -> [start, current]

        def season_rows():
            return [(league, season, team, *pair) for team, pair in now.items()]

        for pdf in batches:
            done = []
            for lg, year, w, l, margin, venue in zip(*(pdf[c].tolist() for c in (
                    "League", "Season", "WTeamID", "LTeamID", "Margin", "Venue"))):
                if (lg, year) != (league, season):
                    done += season_rows()
                    last = {**last, **{t: p[1] for t, p in now.items()}} if lg == league else {}
                    league, season, now = lg, year, {}
                for team in (w, l):
                    if team not in now:
                        start = base + keep * (last.get(team, base) - base)
                        now[team] = [start, start]
                delta = change(now[w][1], now[l][1], margin, venue)
                now[w][1] += delta
                now[l][1] -= delta
            if done:
                yield pd.DataFrame(done, columns=names)
        if now:
            yield pd.DataFrame(season_rows(), columns=names)

    ordered = _slim_games(games).repartition("League").sortWithinPartitions(
        "League", "Season", "DayNum", "GameSeq")
    return ordered.mapInPandas(fold, "League string, Season int, TeamID bigint, StartElo double, "
                                     "Elo double")


def _make_fold(cfg: EloConfig, trajectory: bool, keep_venue: bool = False):
    base, change = cfg.base, _change(cfg)

    def fold(batches):
        import pandas as pd

        key = None
        ratings: dict = {}

        def final_frame(group_key, table):
            return pd.DataFrame({
                "League": [group_key[0]] * len(table),
                "Season": [group_key[1]] * len(table),
                "TeamID": list(table.keys()),
                "Elo": list(table.values()),
            })

        for pdf in batches:
            leagues = pdf["League"].tolist()
            seasons = pdf["Season"].tolist()
            winners = pdf["WTeamID"].tolist()
            losers = pdf["LTeamID"].tolist()
            margins = pdf["Margin"].tolist()
            venues = pdf["Venue"].tolist()
            n = len(winners)
            w_before = [0.0] * n
            l_before = [0.0] * n
            deltas = [0.0] * n
            done = []
            for i in range(n):
                row_key = (leagues[i], seasons[i])
                if row_key != key:
                    if key is not None and not trajectory:
                        done.append(final_frame(key, ratings))
                    key, ratings = row_key, {}
                w, l = winners[i], losers[i]
                rw = ratings.get(w, base)
                rl = ratings.get(l, base)
                delta = change(rw, rl, margins[i], venues[i])
                ratings[w] = rw + delta
                ratings[l] = rl - delta
                w_before[i], l_before[i], deltas[i] = rw, rl, delta
            if trajectory:
                cols = ["League", "Season", "DayNum", "GameSeq", "WTeamID", "LTeamID"]
                out = pdf[cols + (["Venue"] if keep_venue else [])].copy()
                out["WEloBefore"] = w_before
                out["LEloBefore"] = l_before
                out["Delta"] = deltas
                yield out
            elif done:
                yield pd.concat(done, ignore_index=True)
        if key is not None and not trajectory:
            yield final_frame(key, ratings)

    return fold


def elo_ratings(games: DataFrame, config: EloConfig = EloConfig()) -> DataFrame:
    """End-of-season rating of every team that played in each (League, Season).

    ``games`` holds valid compact results (League, Season, DayNum, GameSeq, WTeamID, LTeamID,
    WScore, LScore, WLoc). Games apply in (DayNum, GameSeq) order; identical repeated rows
    apply twice.
    """
    return _ordered_games(games).mapInPandas(_make_fold(config, False), FINAL_SCHEMA)


def elo_game_trajectory(games: DataFrame, config: EloConfig = EloConfig(),
                        keep_venue: bool = False) -> DataFrame:
    """Per game: both teams' ratings just before it and the rating change it caused.

    With ``keep_venue`` the output also carries ``Venue``: +1 if the winner was at home, -1 if
    away, 0 otherwise.
    """
    schema = TRAJECTORY_SCHEMA
    if keep_venue:
        schema = schema.replace("LTeamID bigint, ", "LTeamID bigint, Venue int, ")
    return _ordered_games(games).mapInPandas(_make_fold(config, True, keep_venue), schema)


def pregame_expectation(trajectory: DataFrame, config: EloConfig = EloConfig()) -> DataFrame:
    """Per game of a trajectory with ``Venue``: the probability, as rated before the game, that
    the lower team id wins (``P``), and whether it did (``Target``)."""
    diff = (F.col("WEloBefore") + F.lit(config.hfa) * F.col("Venue") - F.col("LEloBefore"))
    p_winner = elo_expectation(diff, config)
    lower_won = F.col("WTeamID") < F.col("LTeamID")
    return trajectory.select(
        "League", "Season", "DayNum", "GameSeq",
        F.when(lower_won, p_winner).otherwise(1.0 - p_winner).alias("P"),
        lower_won.cast("int").alias("Target"))


def elo_expectation(diff: F.Column, config: EloConfig = EloConfig()) -> F.Column:
    """Win probability implied by a rating difference."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -diff / F.lit(config.scale)))
