"""Models fitted to daily bars: factors, weights, forecasts, segments and scores."""
