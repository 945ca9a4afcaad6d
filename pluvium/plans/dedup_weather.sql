-- dedup_weather: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT city_id, min(time) AS time, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco FROM weather_hourly GROUP BY city_id, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco
