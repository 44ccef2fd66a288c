"""Matchup and model reports, each a function of (spark, folder of tables).

Reports that fit models use the full forecast settings (:class:`ModelConfig`) and fit the
leagues' models concurrently; see :mod:`bracketry.plans.forecast`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators.games import (efficiency_ratings, game_context_flags, possessions,
                                       team_game_unpivot)
from bracketry.operators.matchups import (canonical_matchups, model_input_columns, pair_features,
                                          parse_matchup_id, route_league, season_holdout)
from bracketry.operators.model import MedianImputer, ModelConfig, predict_win_probability
from bracketry.operators.season import form_before_day
from bracketry.plans.common import round_doubles
from bracketry.plans.features import build_team_features, load_feature_inputs, persist_table
from bracketry.plans.forecast import (FLAGSHIP_LEAGUES, fit_and_store_requests, fit_leagues,
                                      prepare_inputs, run_forecast, score_requests,
                                      scoring_matchups, training_matchups)
from bracketry.session import run_folder
from bracketry.sources.tables import load_games, read_predictions, read_table, reject_null_keys


def _tourney(spark: SparkSession, folder: str) -> DataFrame:
    return reject_null_keys(read_table(spark, folder, "tourney_compact"), "tourney_compact")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return reject_null_keys(read_table(spark, folder, "matchup_requests"), "matchup_requests")


def canonical_matchups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each postseason game with the lower id as Team1 and Target = 1 if Team1 won."""
    return canonical_matchups(_tourney(spark, folder))


def pregame_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular-season game as a labelled pair with both teams' form before that day.

    Rows to train a model on that never see the day of the game or later."""
    games = load_games(spark, folder, "regular_detailed")
    sides = efficiency_ratings(possessions(game_context_flags(team_game_unpivot(games))))
    return round_doubles(pair_features(
        canonical_matchups(games, "DayNum"), form_before_day(sides),
        ["Games", "WinPct", "Margin", "NetRtg"], keys=("League", "Season", "DayNum")))


def season_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled postseason games of the flagship leagues split into train and valid sides."""
    return season_holdout(canonical_matchups(_tourney(spark, folder)))


def parse_matchup_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each request ID split into Season, Team1 and Team2 (in order, never reordered)."""
    return parse_matchup_id(_requests(spark, folder).select("ID"))


def route_league_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each request routed to league M (Team1 < 3000) or W."""
    return route_league(parse_matchup_id(_requests(spark, folder).select("ID"))).select(
        "ID", "League")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    detailed, compact, ranks = load_feature_inputs(spark, folder)
    return persist_table(build_team_features(detailed, compact, ranks),
                         os.path.join(run_folder(spark, "team_features"), "features"))


def training_matchups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Postseason games with both teams' features (T1_, T2_) and their differences (D_)."""
    return round_doubles(training_matchups(_features(spark, folder), _tourney(spark, folder)))


def scoring_matchups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matchup requests parsed, routed and joined to both teams' features and differences."""
    return round_doubles(scoring_matchups(_features(spark, folder), _requests(spark, folder)))


def _league_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_inputs(spark, folder, run_folder(spark, "forecast")).matchups


def median_impute_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship leagues' training matchups as their models see them: every gap in a model
    input holds the input's median over the league's matchups. Inputs without any value in a league
    are dropped there, so they are NULL if the other league has them."""
    matchups = _league_matchups(spark, folder)
    filled = None
    for league in FLAGSHIP_LEAGUES:
        part = matchups.filter(F.col("League") == league)
        imputer = MedianImputer(inputCols=model_input_columns(part)).fit(part)
        rows = imputer.transform(part).select(
            "League", "Season", "Team1", "Team2", "Target", *imputer.outputCols())
        filled = rows if filled is None else filled.unionByName(rows, allowMissingColumns=True)
    return round_doubles(filled)


def model_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagship league: the ordered model inputs left after dropping inputs that are NULL
    in every one of the league's training matchups."""
    matchups = _league_matchups(spark, folder)
    inputs = model_input_columns(matchups)
    # One row per league with each input's number of values.
    known = {r["League"]: r for r in matchups.groupBy("League").agg(
        *[F.count(c).alias(c) for c in inputs]).collect()}
    rows = [(league, i + 1, c) for league in FLAGSHIP_LEAGUES if league in known
            for i, c in enumerate(c for c in inputs if known[league][c])]
    return spark.createDataFrame(rows, "League string, Position int, FeatureColumn string")


def fit_win_model_report(spark: SparkSession, folder: str,
                         config: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit each flagship league's model on all its postseason seasons and describe it: training
    rows, inputs, trees, and the Brier score on the training rows."""
    matchups = _league_matchups(spark, folder)
    fits = fit_leagues(matchups, config, validate=False)
    rows = []
    for league, fit in fits.items():
        if fit.model is None:
            continue
        part = matchups.filter(F.col("League") == league)
        scored = predict_win_probability(fit.model, part)
        r = scored.agg(F.count("*").alias("n"),
                       F.avg(F.pow(F.col("Probability") - F.col("Target"), 2)).alias("b")).first()
        rows.append((league, int(r["n"]), len(fit.inputs), int(fit.model.stages[-1].getNumTrees),
                     float(r["b"])))
    return round_doubles(spark.createDataFrame(
        rows, "League string, TrainingGames bigint, Inputs int, Trees int, TrainingBrier double"))


def holdout_validation(spark: SparkSession, folder: str,
                       config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per flagship league: Brier score on seasons from the cutoff on, of the model fitted on
    the earlier seasons (medians learned from those training rows only)."""
    matchups = _league_matchups(spark, folder)
    fits = fit_leagues(matchups, config, validate=True, refit=False)
    rows = [(f.league, f.valid_games, f.brier) for f in fits.values() if f.brier is not None]
    return round_doubles(spark.createDataFrame(rows, "League string, Games bigint, Brier double"))


def predict_win_probability_report(spark: SparkSession, folder: str,
                                   config: ModelConfig = ModelConfig()) -> DataFrame:
    """Unclipped probability that Team1 wins for every request, from its league's model fitted
    on all postseason seasons."""
    work = run_folder(spark, "forecast")
    fits, requests = fit_and_store_requests(prepare_inputs(spark, folder, work), work, config,
                                            validate=False)
    return round_doubles(score_requests(fits, requests))


def tournament_forecast(spark: SparkSession, folder: str, out_path: str | None = None,
                        config: ModelConfig = ModelConfig()) -> DataFrame:
    """The whole forecast run; returns the written ``ID,Pred`` file (sorted by ID)."""
    work = run_folder(spark, "forecast")
    out = out_path or os.path.join(work, "predictions")
    run_forecast(spark, folder, out, work, config)
    return round_doubles(read_predictions(spark, out))
