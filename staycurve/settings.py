"""Defaults shared by the jobs."""

from datetime import datetime

from staycurve.operators.grids import TimeGrid

# The reporting time. Jobs take it as an argument and never read the clock, so runs are repeatable.
AS_OF = datetime(2025, 1, 1)

# The churn forecast horizon.
HORIZON_DAYS = 210

# The cutoff date for backtests. The forecast horizon ends before AS_OF.
BACKTEST_CUTOFF = datetime(2024, 6, 1)

HOLDOUT_ROWS = 25
TRAINING_HOLDOUT_SEED = 185
STUDY_HOLDOUT_SEED = 7891

# Exported curves are evaluated at 0, 30, ..., 1500 days; error curves at 1, 1.5, ..., 1499.5 days.
MONTHLY_GRID = TimeGrid.of_days(start=0, stop=1501, step=30)
HALF_DAY_GRID = TimeGrid.of_days(start=1, stop=1500, step=0.5)
