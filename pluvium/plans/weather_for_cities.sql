-- weather_for_cities: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT w.city_id, m.city, m.lat, m.lon, w.time, w.temp, w.dwpt, w.rhum, w.prcp, w.snow, w.wdir, w.wspd, w.wpgt, w.pres, w.tsun, w.coco
FROM weather_hourly w JOIN municipalities m USING (city_id)
WHERE w.time >= TIMESTAMP '2024-01-01 00:00:00' AND w.time <= TIMESTAMP '2025-01-01 00:00:00'
