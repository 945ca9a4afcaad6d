-- series_preview: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT city_id, CAST(rank AS INTEGER) AS rank, time, temp, dwpt, rhum, prcp, wdir, wspd, pres, coco FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY time) AS rank FROM weather_hourly) WHERE rank <= 5
