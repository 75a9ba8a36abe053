"""Models fitted to the measurements: clustering, forecasting, estimation and classification."""
