"""Reports built on end-of-season Elo ratings, each a function of (spark, folder of tables).

Ratings fold the valid regular-season compact results of each league-season in (DayNum,
GameSeq) order. Where a report says "feature rows", a team's rating is used only if the team
has a box-score game (a valid ``regular_detailed`` row) in that league-season, matching the
team-season feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.functions.columns import clip
from bracketry.operators.bracket import advancement_odds
from bracketry.operators.diagnostics import equal_width_histogram, latest_season
from bracketry.operators.elo import (EloConfig, elo_expectation, elo_game_trajectory,
                                     elo_ratings, elo_with_carryover, pregame_expectation)
from bracketry.operators.games import team_game_unpivot
from bracketry.operators.matchups import (canonical_matchups, pair_features, parse_matchup_id,
                                          route_league)
from bracketry.operators.model import PROBABILITY_CLIP
from bracketry.operators.season import TEAM_SEASON
from bracketry.plans.common import round_doubles
from bracketry.session import run_folder
from bracketry.sources.tables import (load_games, read_predictions, read_table,
                                      reject_null_keys, write_predictions)


def _ratings(spark: SparkSession, folder: str, config: EloConfig = EloConfig()) -> DataFrame:
    return elo_ratings(load_games(spark, folder, "regular_compact"), config)


def _feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(League, Season, TeamID) with a valid box-score game, plus that team-season's WinPct."""
    tg = team_game_unpivot(load_games(spark, folder, "regular_detailed"))
    return tg.groupBy(*TEAM_SEASON).agg(F.avg("Win").cast("double").alias("WinPct"))


def _feature_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with their Elo (NULL without compact games) and WinPct."""
    return _feature_rows(spark, folder).join(_ratings(spark, folder), TEAM_SEASON, "left")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    req = reject_null_keys(read_table(spark, folder, "matchup_requests"), "matchup_requests")
    return route_league(parse_matchup_id(req.select("ID")))


def _interleave(df: DataFrame, lead: list[str], feats: list[str]) -> DataFrame:
    cols = [f"{p}_{c}" for c in feats for p in ("T1", "T2", "D")]
    return df.select(*lead, *cols)


def elo_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-season Elo of every team in every league-season (start 1500, k 20, home 70)."""
    return round_doubles(_ratings(spark, folder))


def elo_game_trajectory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per regular-season game: both teams' ratings just before it and the change it caused."""
    games = load_games(spark, folder, "regular_compact")
    return round_doubles(elo_game_trajectory(games))


def elo_power_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All teams of every league-season ranked by end-of-season Elo; ties share a rank."""
    w = Window.partitionBy("League", "Season").orderBy(F.col("Elo").desc())
    ranked = _ratings(spark, folder).withColumn("Rank", F.rank().over(w).cast("int"))
    return round_doubles(ranked)


def _tourney(spark: SparkSession, folder: str) -> DataFrame:
    return reject_null_keys(read_table(spark, folder, "tourney_compact"), "tourney_compact")


def tourney_upsets(spark: SparkSession, folder: str) -> DataFrame:
    """Postseason games won by the team with the lower end-of-regular-season Elo."""
    ratings = _ratings(spark, folder)
    w = ratings.select("League", "Season", F.col("TeamID").alias("WTeamID"),
                       F.col("Elo").alias("WElo"))
    lo = ratings.select("League", "Season", F.col("TeamID").alias("LTeamID"),
                        F.col("Elo").alias("LElo"))
    games = _tourney(spark, folder).select("League", "Season", "GameSeq", "WTeamID", "LTeamID")
    out = (games.join(w, ["League", "Season", "WTeamID"])
           .join(lo, ["League", "Season", "LTeamID"])
           .filter(F.col("WElo") < F.col("LElo")))
    return round_doubles(out.select("League", "Season", "GameSeq", "WTeamID", "LTeamID",
                                    "WElo", "LElo"))


def _labelled_with_elo(spark: SparkSession, folder: str, ratings: DataFrame) -> DataFrame:
    games = canonical_matchups(_tourney(spark, folder))
    r1 = ratings.select("League", "Season", F.col("TeamID").alias("Team1"),
                        F.col("Elo").alias("Elo1"))
    r2 = ratings.select("League", "Season", F.col("TeamID").alias("Team2"),
                        F.col("Elo").alias("Elo2"))
    out = (games.join(r1, ["League", "Season", "Team1"], "left")
           .join(r2, ["League", "Season", "Team2"], "left"))
    return out.withColumn("P", elo_expectation(F.col("Elo1") - F.col("Elo2")))


def tourney_elo_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """Per postseason game: the Elo-implied chance that the lower id wins, and the result."""
    out = _labelled_with_elo(spark, folder, _ratings(spark, folder))
    return round_doubles(out.select("League", "Season", "GameSeq", "Team1", "Team2", "Target",
                                    "Elo1", "Elo2", "P"))


def elo_brier_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: Brier score of Elo-implied probabilities on postseason games.

    Only ratings of teams with a feature row count; games missing either rating are skipped.
    """
    ratings = _feature_ratings(spark, folder).select(*TEAM_SEASON, "Elo")
    scored = _labelled_with_elo(spark, folder, ratings).filter(F.col("P").isNotNull())
    out = scored.groupBy("League").agg(
        F.count("*").alias("Games"),
        F.avg(F.pow(F.col("P") - F.col("Target"), 2)).cast("double").alias("Brier"))
    return round_doubles(out)


def tourney_matchup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled postseason games with both teams' Elo and WinPct and their differences."""
    feats = _feature_ratings(spark, folder)
    games = canonical_matchups(_tourney(spark, folder)).select(
        "League", "Season", "Team1", "Team2", "Target")
    paired = pair_features(games, feats, ["Elo", "WinPct"])
    return round_doubles(_interleave(paired, ["League", "Season", "Team1", "Team2", "Target"],
                                     ["Elo", "WinPct"]))


def request_matchup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Matchup requests with both teams' Elo and WinPct in the request season; none dropped."""
    feats = _feature_ratings(spark, folder)
    req = _requests(spark, folder).select("ID", "League", "Season", "Team1", "Team2")
    paired = pair_features(req, feats, ["Elo", "WinPct"])
    return round_doubles(_interleave(paired, ["ID", "League", "Season", "Team1", "Team2"],
                                     ["Elo", "WinPct"]))


def unmatched_request_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Requests naming a team with no feature row in the request's league and season."""
    keys = _feature_rows(spark, folder).select(*TEAM_SEASON)
    k1 = keys.select("League", "Season", F.col("TeamID").alias("Team1"),
                     F.lit(False).alias("Team1Missing"))
    k2 = keys.select("League", "Season", F.col("TeamID").alias("Team2"),
                     F.lit(False).alias("Team2Missing"))
    req = _requests(spark, folder).select("ID", "League", "Season", "Team1", "Team2")
    out = (req.join(k1, ["League", "Season", "Team1"], "left")
           .join(k2, ["League", "Season", "Team2"], "left")
           .select("ID", "League", "Season", "Team1", "Team2",
                   F.coalesce("Team1Missing", F.lit(True)).alias("Team1Missing"),
                   F.coalesce("Team2Missing", F.lit(True)).alias("Team2Missing")))
    return out.filter(F.col("Team1Missing") | F.col("Team2Missing"))


def elo_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, Pred): the clipped Elo expectation of each request; NULL if a rating is missing."""
    feats = _feature_ratings(spark, folder).select(*TEAM_SEASON, "Elo")
    req = _requests(spark, folder).select("ID", "League", "Season", "Team1", "Team2")
    paired = pair_features(req, feats, ["Elo"])
    lo, hi = PROBABILITY_CLIP
    return paired.select("ID", clip(elo_expectation(F.col("D_Elo")), lo, hi).alias("Pred"))


def elo_baseline_forecast(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the Elo baseline forecast as one sorted ``ID,Pred`` CSV and return what was written."""
    path = out_path or run_folder(spark, "elo_baseline_forecast")
    write_predictions(round_doubles(elo_baseline_predictions(spark, folder)), path)
    return read_predictions(spark, path)


def elo_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Per league: ``bins`` equal-width bins of end-of-season Elo over the feature rows of the
    league's latest season (the season is chosen before missing ratings are dropped)."""
    rows = latest_season(_feature_ratings(spark, folder))
    hist = equal_width_histogram(rows, "Elo", ["League", "Season"], bins, "Teams")
    return round_doubles(hist.select("League", "Season", "Bin", "Lo", "Hi", "Teams"))


def elo_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per league: how well pre-game Elo expectations match outcomes in the regular season.

    Every valid game is seen from the lower team id; its pre-game probability (home advantage
    included) falls into one of ``bins`` equal bins of [0, 1]. Per bin: games, mean predicted
    probability and the share the lower id actually won. A calibrated rating has the two close.
    """
    traj = elo_game_trajectory(load_games(spark, folder, "regular_compact"), keep_venue=True)
    pg = pregame_expectation(traj)
    binned = pg.withColumn(
        "Bin", F.least(F.floor(F.col("P") * bins) + 1, F.lit(bins)).cast("int"))
    out = binned.groupBy("League", "Bin").agg(
        F.count("*").alias("Games"),
        F.avg("P").cast("double").alias("MeanProb"),
        F.avg("Target").cast("double").alias("WinShare"))
    return round_doubles(out)


def elo_season_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-season: Elo at its start and end when three quarters of last season's distance to
    the mean carry over."""
    return round_doubles(elo_with_carryover(load_games(spark, folder, "regular_compact")))


def conference_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Per league-season and conference: members that played, their mean end-of-season Elo, and
    their win share against teams from outside the conference.

    A team listed in several conferences counts in each; opponents without one are outside."""
    members = (read_table(spark, folder, "team_conferences")
               .where("ConfAbbrev is not null").select(*TEAM_SEASON, "ConfAbbrev").distinct())
    season = ["League", "Season"]
    conference = [*season, "ConfAbbrev"]
    strength = members.join(_ratings(spark, folder), TEAM_SEASON).groupBy(*conference).agg(
        F.count("*").alias("Teams"), F.avg("Elo").alias("MeanElo"))

    # Games are counted per pair of teams first, then attributed to each side's conferences.
    pairs = (load_games(spark, folder, "regular_compact")
             .groupBy(*season, "WTeamID", "LTeamID").agg(F.count("*").alias("n")))
    sides = pairs.select(*season, "n", F.explode(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("Other"),
                 F.lit(1).alias("Won")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.col("WTeamID").alias("Other"),
                 F.lit(0).alias("Won")))).alias("s")).select(*season, "n", "s.*")
    inside = members.withColumnRenamed("TeamID", "Other")
    outside = sides.join(members, TEAM_SEASON).join(inside, [*conference, "Other"], "left_anti")
    games = outside.groupBy(*conference).agg(
        F.sum("n").alias("NonConfGames"),
        (F.sum(F.col("n") * F.col("Won")) / F.sum("n")).alias("NonConfWinShare"))
    return round_doubles(strength.join(games, conference, "left").select(
        *conference, "Teams", "MeanElo",
        F.coalesce("NonConfGames", F.lit(0)).cast("bigint").alias("NonConfGames"),
        "NonConfWinShare"))


def bracket_advancement_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Per league-season: the best teams by end-of-season Elo in a seeded knockout bracket, with
    each one's chance to win every round."""
    return round_doubles(advancement_odds(_ratings(spark, folder)), 9)
