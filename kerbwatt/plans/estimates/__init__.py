"""Summary statistics, forecasts and imputation of late or suppressed counts."""
