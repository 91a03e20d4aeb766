"""Statistical modelling jobs: curve fits, forecasts, risk scores and record linkage."""
