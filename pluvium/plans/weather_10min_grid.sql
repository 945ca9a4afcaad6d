-- weather_10min_grid: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH dedup AS (SELECT city_id, min(time) AS time FROM weather_hourly GROUP BY city_id, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco),
bounds AS (SELECT city_id, min(time) AS lo, max(time) AS hi FROM dedup GROUP BY city_id),
grid AS (SELECT city_id, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS slot FROM bounds),
times AS (SELECT DISTINCT city_id, time FROM dedup)
SELECT g.city_id, g.slot, t.time IS NOT NULL AS has_weather FROM grid g LEFT JOIN times t ON t.city_id = g.city_id AND t.time = g.slot
