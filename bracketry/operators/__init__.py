"""DataFrame -> DataFrame operators: games, team-seasons, Elo, pairs, model, diagnostics."""
