"""DataFrame operators: cleaning, statistics, ranking, clustering, quality checks and series shaping."""
