"""The tournament forecast: features, one model per flagship league, validated, refitted and
used to score every matchup request.

Steps of :func:`run_forecast`:

1. read the inputs by column name with declared types and reject NULL key columns;
2. build the team-season feature table and persist it (one build serves every join and fit);
3. label the postseason games (lower id as ``Team1``) and join both teams' features;
4. per league (the leagues run concurrently): fit on seasons before the cutoff and report
   the Brier score on the later seasons, then refit on all seasons;
5. score the league's requests, clip to [0.02, 0.98], and write one CSV sorted by ID.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators.matchups import (HOLDOUT_CUTOFFS, canonical_matchups,
                                          model_input_columns, pair_features,
                                          parse_matchup_id, route_league)
from bracketry.operators.model import (ModelConfig, brier_score, clip_probability,
                                       fit_win_model, model_inputs, predict_win_probability)
from bracketry.operators.season import ranks_of_teams
from bracketry.plans.features import (FEATURE_COLUMNS, build_team_features,
                                      load_feature_inputs, persist_table)
from bracketry.sources.tables import read_tables, reject_null_keys, write_predictions

log = logging.getLogger("bracketry.forecast")

FLAGSHIP_LEAGUES = ("M", "W")


def training_matchups(features: DataFrame, tourney: DataFrame) -> DataFrame:
    """Labelled postseason games with ``T1_*``, ``T2_*`` and ``D_*`` features; games whose
    teams lack features stay, with NULLs."""
    return pair_features(canonical_matchups(tourney), features, FEATURE_COLUMNS)


def scoring_matchups(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests parsed into (Season, Team1, Team2), routed to a league and joined to features.
    Requests for unknown teams are kept."""
    parsed = route_league(parse_matchup_id(requests.select("ID")))
    return pair_features(parsed.select("ID", "League", "Season", "Team1", "Team2"),
                         features, FEATURE_COLUMNS)


@dataclass
class LeagueFit:
    league: str
    model: PipelineModel | None
    inputs: list[str] = field(default_factory=list)
    valid_games: int = 0
    brier: float | None = None


def validate_league(train: DataFrame, valid: DataFrame, config: ModelConfig
                    ) -> tuple[int, float | None]:
    """Fit on ``train``, score ``valid``; (validation games, Brier) or (0, None) if a side is empty."""
    if train.isEmpty() or valid.isEmpty():
        return 0, None
    cols = model_input_columns(train)
    model = fit_win_model(train, cols, config)
    row = brier_score(predict_win_probability(model, valid)).first()
    return int(row["Games"]), float(row["Brier"])


def _fit_all(rows: DataFrame, config: ModelConfig) -> PipelineModel | None:
    if rows.isEmpty():
        return None
    return fit_win_model(rows, model_input_columns(rows), config)


def fit_leagues(matchups: DataFrame, config: ModelConfig, leagues=FLAGSHIP_LEAGUES,
                cutoffs: dict[str, int] = HOLDOUT_CUTOFFS, validate: bool = True,
                refit: bool = True) -> dict[str, LeagueFit]:
    """Per league: the holdout fit (seasons before the cutoff, scored on the rest) and the
    refit on all seasons.

    The fits are independent of one another, so their Spark jobs are submitted side by side
    from driver threads; each fit's training rows are few, so the fits share the cluster
    instead of queueing behind each other.
    """
    fits = {lg: LeagueFit(lg, None) for lg in leagues}
    with ThreadPoolExecutor(max_workers=2 * len(leagues)) as pool:
        pending = []
        for lg in leagues:
            rows = matchups.filter(F.col("League") == lg)
            cutoff = cutoffs.get(lg)
            if validate and cutoff is not None:
                train = rows.filter(F.col("Season") < cutoff)
                valid = rows.filter(F.col("Season") >= cutoff)
                pending.append((lg, "valid", pool.submit(validate_league, train, valid, config)))
            if refit:
                pending.append((lg, "final", pool.submit(_fit_all, rows, config)))
        for lg, kind, fut in pending:
            if kind == "valid":
                fits[lg].valid_games, fits[lg].brier = fut.result()
                if fits[lg].brier is not None:
                    log.info("holdout Brier %s: %.6f over %d games", lg, fits[lg].brier,
                             fits[lg].valid_games)
            else:
                fits[lg].model = fut.result()
                if fits[lg].model is not None:
                    fits[lg].inputs = model_inputs(fits[lg].model)
    return fits


def score_requests(fits: dict[str, LeagueFit], scoring: DataFrame) -> DataFrame:
    """(ID, League, Season, Team1, Team2, Probability) for every request.

    Raises ValueError if a request's league has no model, as every request needs its forecast."""
    fitted = [league for league, fit in fits.items() if fit.model is not None]
    unserved = scoring.filter(~F.coalesce(F.col("League").isin(fitted), F.lit(False))).first()
    if unserved:
        raise ValueError(f"request {unserved['ID']}: league {unserved['League']} has no model, "
                         "because it has no postseason games to learn from")
    parts = []
    for league in fitted:
        fit = fits[league]
        rows = scoring.filter(F.col("League") == league)
        scored = predict_win_probability(fit.model, rows)
        parts.append(scored.select("ID", "League", "Season", "Team1", "Team2", "Probability"))
    if not parts:
        # Neither requests nor models.
        return scoring.sparkSession.createDataFrame(
            [], "ID string, League string, Season int, Team1 bigint, Team2 bigint, "
                "Probability double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ForecastInputs:
    features: DataFrame
    matchups: DataFrame
    scoring: DataFrame


def prepare_inputs(spark: SparkSession, folder: str, work_path: str,
                   leagues=FLAGSHIP_LEAGUES) -> ForecastInputs:
    """Read the tables, persist the feature table, and build training and scoring matchups.

    The training matchups are persisted too, as every fit reads them several times.
    """
    detailed, compact, ranks = load_feature_inputs(spark, folder)
    wanted = F.col("League").isin(list(leagues))
    detailed, compact = detailed.filter(wanted), compact.filter(wanted)
    features = persist_table(build_team_features(detailed, compact, ranks_of_teams(ranks, detailed)),
                             os.path.join(work_path, "team_features"))
    tourney, requests = (reject_null_keys(table, name) for name, table in
                         read_tables(spark, folder, "tourney_compact", "matchup_requests").items())
    matchups = training_matchups(features, tourney.filter(F.col("League").isin(list(leagues))))
    return ForecastInputs(features,
                          persist_table(matchups, os.path.join(work_path, "training_matchups")),
                          scoring_matchups(features, requests))


def fit_and_store_requests(inputs: ForecastInputs, work_path: str, config: ModelConfig,
                           leagues=FLAGSHIP_LEAGUES, cutoffs: dict[str, int] = HOLDOUT_CUTOFFS,
                           validate: bool = True) -> tuple[dict[str, LeagueFit], DataFrame]:
    """The leagues' fits and the requests with their features, for :func:`score_requests`.

    Fits leave most of the cluster idle, so the requests are joined to their features and stored
    meanwhile. Each league's scoring then reads the stored rows instead of joining them again.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        stored = pool.submit(persist_table, inputs.scoring,
                             os.path.join(work_path, "scoring_matchups"))
        fits = fit_leagues(inputs.matchups, config, leagues, cutoffs, validate)
        return fits, stored.result()


@dataclass
class ForecastResult:
    predictions: DataFrame
    validation: DataFrame
    fits: dict[str, LeagueFit]


def run_forecast(spark: SparkSession, folder: str, out_path: str, work_path: str,
                 config: ModelConfig = ModelConfig(), leagues=FLAGSHIP_LEAGUES,
                 cutoffs: dict[str, int] = HOLDOUT_CUTOFFS) -> ForecastResult:
    """Run the whole forecast and write ``out_path`` as one ``ID,Pred`` CSV sorted by ID.

    The holdout report (League, Games, Brier) is logged and written as CSV to
    ``{work_path}/holdout_brier``; the feature table stays in ``{work_path}/team_features``, and the
    requests with their features in ``{work_path}/scoring_matchups``.
    """
    inputs = prepare_inputs(spark, folder, work_path, leagues)
    fits, requests = fit_and_store_requests(inputs, work_path, config, leagues, cutoffs)
    validation = spark.createDataFrame(
        [(f.league, f.valid_games, f.brier) for f in fits.values() if f.brier is not None],
        "League string, Games bigint, Brier double")
    report = validation.coalesce(1).write.mode("errorifexists").option("header", True)
    # The short report is written while the requests are scored.
    with ThreadPoolExecutor(max_workers=1) as pool:
        written = pool.submit(report.csv, os.path.join(work_path, "holdout_brier"))
        scored = score_requests(fits, requests)
        preds = clip_probability(scored.select("ID", F.col("Probability").alias("Pred")))
        write_predictions(preds, out_path)
        written.result()
    return ForecastResult(preds, validation, fits)
