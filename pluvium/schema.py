"""Column names and column groups shared by the jobs."""

from __future__ import annotations

# The eleven text fields of one raw gauge reading, in the order the public
# API returns them, followed by the month partition column of landed data.
RECORD_FIELDS = [
    "fechaobservacion",
    "valorobservado",
    "municipio",
    "latitud",
    "longitud",
    "codigoestacion",
    "codigosensor",
    "departamento",
    "descripcionsensor",
    "nombreestacion",
    "unidadmedida",
]
RAW_COLUMNS = RECORD_FIELDS + ["month"]

# Hourly weather measures in table order.
WEATHER_MEASURES = [
    "temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco",
]
# Measures carried into the 10-minute enriched series (snow, gust and
# sunshine are dropped), interpolated one by one.
INTERPOLATED_MEASURES = ["temp", "dwpt", "rhum", "prcp", "wdir", "wspd", "pres", "coco"]
# Measures of the enriched series after rain reconciliation.
ENRICHED_MEASURES = ["temp", "dwpt", "rhum", "wdir", "wspd", "pres", "coco"]
# Weather measures standardised by the weather scaler.
SCALED_WEATHER_MEASURES = ["temp", "dwpt", "rhum", "wdir", "wspd", "pres", "coco"]
# Measures summarised by the describe jobs.
DESCRIBED_MEASURES = ["temp", "dwpt", "rhum", "prcp", "wdir", "wspd", "pres", "coco"]

# Hourly aggregates of the enriched series: (output name, function, input).
HOURLY_AGGREGATES = [
    ("precipitacion_h", "sum", "precipitacion"),
    ("precipitacion_min", "min", "precipitacion"),
    ("precipitacion_max", "max", "precipitacion"),
    ("temp_mean", "avg", "temp"),
    ("temp_min", "min", "temp"),
    ("temp_max", "max", "temp"),
    ("rhum_mean", "avg", "rhum"),
    ("wspd_max", "max", "wspd"),
    ("wspd_min", "min", "wspd"),
    ("wspd_avg", "avg", "wspd"),
    ("wdir_avg", "avg", "wdir"),
    ("dwpt_avg", "avg", "dwpt"),
    ("pres_max", "max", "pres"),
    ("pres_min", "min", "pres"),
    ("pres_avg", "avg", "pres"),
    ("coco_max", "max", "coco"),
]
CALENDAR_COLUMNS = ["day_of_year", "day_of_week", "month", "hour_of_day"]
CYCLIC_COLUMNS = ["doy_sin", "doy_cos", "dow_sin", "dow_cos", "hod_sin", "hod_cos"]
HOURLY_FEATURE_COLUMNS = (
    ["city_id", "hour"] + [a[0] for a in HOURLY_AGGREGATES] + CALENDAR_COLUMNS + CYCLIC_COLUMNS
)

TARGET = "precipitacion_h"
# The eighteen feature columns that are standardised with training statistics.
SCALED_FEATURES = [
    "precipitacion_min", "precipitacion_max",
    "temp_mean", "temp_min", "temp_max", "rhum_mean",
    "wspd_max", "wspd_min", "wspd_avg", "wdir_avg", "dwpt_avg",
    "pres_max", "pres_min", "pres_avg", "coco_max",
    "day_of_year", "day_of_week", "hour_of_day",
]
# The 23 model inputs of one time step, in order. The three rain columns
# are never inputs.
MODEL_INPUTS = [
    "temp_mean", "temp_min", "temp_max", "rhum_mean",
    "wspd_max", "wspd_min", "wspd_avg", "wdir_avg", "dwpt_avg",
    "pres_max", "pres_min", "pres_avg", "coco_max",
    "day_of_year", "day_of_week", "month", "hour_of_day",
    "doy_sin", "doy_cos", "dow_sin", "dow_cos", "hod_sin", "hod_cos",
]
WINDOW_SIZE = 30
