-- calendar_features: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH t AS (SELECT DISTINCT time FROM weather_hourly),
c AS (SELECT time, CAST(dayofyear(time) AS INTEGER) AS day_of_year, CAST(isodow(time) - 1 AS INTEGER) AS day_of_week, CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour_of_day FROM t)
SELECT time, day_of_year, day_of_week, month, hour_of_day, sin(2 * pi() * day_of_year / 365.0) AS doy_sin, cos(2 * pi() * day_of_year / 365.0) AS doy_cos, sin(2 * pi() * day_of_week / 7.0) AS dow_sin, cos(2 * pi() * day_of_week / 7.0) AS dow_cos, sin(2 * pi() * hour_of_day / 24.0) AS hod_sin, cos(2 * pi() * hour_of_day / 24.0) AS hod_cos, strftime(time, '%Y_%m') AS period FROM c
