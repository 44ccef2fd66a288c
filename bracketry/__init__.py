"""Spark-native team-season features, Elo ratings and win-probability forecasts for
head-to-head competition results. See the README for the layout and how to run the jobs."""

__version__ = "0.1.0"
