-- apply_weather_scaler: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH train_rows AS (SELECT * FROM weather_hourly WHERE time < TIMESTAMP '2024-10-01 00:00:00'),
stats_long AS (
  SELECT 'temp' AS measure, count(CASE WHEN NOT isnan(temp) THEN temp END) AS n,
    avg(CASE WHEN NOT isnan(temp) THEN temp END) AS mean, stddev_pop(CASE WHEN NOT isnan(temp) THEN temp END) AS std FROM train_rows
  UNION ALL SELECT 'dwpt' AS measure, count(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS n,
    avg(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS mean, stddev_pop(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS std FROM train_rows
  UNION ALL SELECT 'rhum' AS measure, count(CASE WHEN NOT isnan(rhum) THEN rhum END) AS n,
    avg(CASE WHEN NOT isnan(rhum) THEN rhum END) AS mean, stddev_pop(CASE WHEN NOT isnan(rhum) THEN rhum END) AS std FROM train_rows
  UNION ALL SELECT 'wdir' AS measure, count(CASE WHEN NOT isnan(wdir) THEN wdir END) AS n,
    avg(CASE WHEN NOT isnan(wdir) THEN wdir END) AS mean, stddev_pop(CASE WHEN NOT isnan(wdir) THEN wdir END) AS std FROM train_rows
  UNION ALL SELECT 'wspd' AS measure, count(CASE WHEN NOT isnan(wspd) THEN wspd END) AS n,
    avg(CASE WHEN NOT isnan(wspd) THEN wspd END) AS mean, stddev_pop(CASE WHEN NOT isnan(wspd) THEN wspd END) AS std FROM train_rows
  UNION ALL SELECT 'pres' AS measure, count(CASE WHEN NOT isnan(pres) THEN pres END) AS n,
    avg(CASE WHEN NOT isnan(pres) THEN pres END) AS mean, stddev_pop(CASE WHEN NOT isnan(pres) THEN pres END) AS std FROM train_rows
  UNION ALL SELECT 'coco' AS measure, count(CASE WHEN NOT isnan(coco) THEN coco END) AS n,
    avg(CASE WHEN NOT isnan(coco) THEN coco END) AS mean, stddev_pop(CASE WHEN NOT isnan(coco) THEN coco END) AS std FROM train_rows),
stats AS (SELECT measure, n, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM stats_long)
SELECT h.city_id, h.time, CAST((CASE WHEN NOT isnan(h.temp) THEN h.temp END - (SELECT mean FROM stats WHERE measure = 'temp')) / (SELECT scale FROM stats WHERE measure = 'temp') AS DOUBLE) AS temp, CAST((CASE WHEN NOT isnan(h.dwpt) THEN h.dwpt END - (SELECT mean FROM stats WHERE measure = 'dwpt')) / (SELECT scale FROM stats WHERE measure = 'dwpt') AS DOUBLE) AS dwpt, CAST((CASE WHEN NOT isnan(h.rhum) THEN h.rhum END - (SELECT mean FROM stats WHERE measure = 'rhum')) / (SELECT scale FROM stats WHERE measure = 'rhum') AS DOUBLE) AS rhum, CAST((CASE WHEN NOT isnan(h.wdir) THEN h.wdir END - (SELECT mean FROM stats WHERE measure = 'wdir')) / (SELECT scale FROM stats WHERE measure = 'wdir') AS DOUBLE) AS wdir, CAST((CASE WHEN NOT isnan(h.wspd) THEN h.wspd END - (SELECT mean FROM stats WHERE measure = 'wspd')) / (SELECT scale FROM stats WHERE measure = 'wspd') AS DOUBLE) AS wspd, CAST((CASE WHEN NOT isnan(h.pres) THEN h.pres END - (SELECT mean FROM stats WHERE measure = 'pres')) / (SELECT scale FROM stats WHERE measure = 'pres') AS DOUBLE) AS pres, CAST((CASE WHEN NOT isnan(h.coco) THEN h.coco END - (SELECT mean FROM stats WHERE measure = 'coco')) / (SELECT scale FROM stats WHERE measure = 'coco') AS DOUBLE) AS coco FROM weather_hourly h
