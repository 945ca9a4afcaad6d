"""Default parameters of the rainfall jobs."""

import datetime as dt

# Hourly rows before this instant are training rows; the rest validate.
TRAIN_CUTOFF = dt.datetime(2024, 10, 1)
# Hold-out rows start here.
HOLDOUT_START = dt.datetime(2025, 1, 1)
# The capital and the one-year range of the fetch and hold-out loads.
WINDOW_CITY = "NUEVA ARGÓLIDA D.C."
WINDOW_AFTER = dt.datetime(2024, 1, 1)
WINDOW_BEFORE = dt.datetime(2025, 1, 1)
# Range of the weather fetch, both ends included.
WEATHER_START = dt.datetime(2024, 1, 1)
WEATHER_END = dt.datetime(2025, 1, 1)
