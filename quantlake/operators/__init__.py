"""DataFrame -> DataFrame operators: bars, windows, features, reports, quality, watchlist."""
