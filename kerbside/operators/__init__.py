"""DataFrame -> DataFrame jobs: curated tables, baseline, impact, games and live scoring."""
