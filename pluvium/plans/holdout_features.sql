-- holdout_features: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
distinct_rows AS (SELECT DISTINCT * FROM gauge_readings),
typed AS (
  SELECT c.city_id, CASE WHEN regexp_matches(d.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(d.fechaobservacion, 'T', ' ') AS TIMESTAMP) END AS ts,
         TRY_CAST(CASE WHEN regexp_matches(d.valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(d.valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) AS v, TRY_CAST(CASE WHEN regexp_matches(d.latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(d.latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) AS lat, TRY_CAST(CASE WHEN regexp_matches(d.longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(d.longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) AS lon,
         d.codigoestacion AS st
  FROM distinct_rows d JOIN cities c ON upper(nfc_normalize(trim(d.municipio))) = c.nc),
typed_b AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS b FROM typed WHERE ts IS NOT NULL),
fix AS (
  SELECT city_id, b, lat, lon FROM (
    SELECT city_id, b, lat, lon, row_number() OVER (PARTITION BY city_id, b ORDER BY ts, st, lat, lon) AS rn
    FROM typed_b WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
sums AS (SELECT city_id, b, sum(v) AS p FROM typed_b GROUP BY city_id, b),
clean AS (
  SELECT s.city_id, s.b AS fecha_observacion, s.p AS precipitacion, f.lat AS latitud, f.lon AS longitud
  FROM sums s JOIN fix f USING (city_id, b) WHERE s.p IS NOT NULL),
dedup AS (SELECT city_id, min(time) AS time, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco FROM weather_hourly GROUP BY city_id, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco),
points AS (SELECT city_id, time, avg(CASE WHEN NOT isnan(temp) THEN temp END) AS temp, avg(CASE WHEN NOT isnan(dwpt) THEN dwpt END) AS dwpt, avg(CASE WHEN NOT isnan(rhum) THEN rhum END) AS rhum, avg(CASE WHEN NOT isnan(prcp) THEN prcp END) AS prcp, avg(CASE WHEN NOT isnan(wdir) THEN wdir END) AS wdir, avg(CASE WHEN NOT isnan(wspd) THEN wspd END) AS wspd, avg(CASE WHEN NOT isnan(pres) THEN pres END) AS pres, avg(CASE WHEN NOT isnan(coco) THEN coco END) AS coco FROM dedup GROUP BY city_id, time),
bounds AS (SELECT city_id, min(time) AS lo, max(time) AS hi FROM dedup GROUP BY city_id),
grid AS (SELECT city_id, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS slot FROM bounds),
slots AS (SELECT g.city_id, g.slot, p.temp, p.dwpt, p.rhum, p.prcp, p.wdir, p.wspd, p.pres, p.coco FROM grid g LEFT JOIN points p ON p.city_id = g.city_id AND p.time = g.slot),
neigh AS (SELECT city_id, slot, last_value(temp IGNORE NULLS) OVER wp AS temp_v0, last_value(CASE WHEN temp IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS temp_t0, first_value(temp IGNORE NULLS) OVER wf AS temp_v1, first_value(CASE WHEN temp IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS temp_t1, last_value(dwpt IGNORE NULLS) OVER wp AS dwpt_v0, last_value(CASE WHEN dwpt IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS dwpt_t0, first_value(dwpt IGNORE NULLS) OVER wf AS dwpt_v1, first_value(CASE WHEN dwpt IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS dwpt_t1, last_value(rhum IGNORE NULLS) OVER wp AS rhum_v0, last_value(CASE WHEN rhum IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS rhum_t0, first_value(rhum IGNORE NULLS) OVER wf AS rhum_v1, first_value(CASE WHEN rhum IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS rhum_t1, last_value(prcp IGNORE NULLS) OVER wp AS prcp_v0, last_value(CASE WHEN prcp IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS prcp_t0, first_value(prcp IGNORE NULLS) OVER wf AS prcp_v1, first_value(CASE WHEN prcp IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS prcp_t1, last_value(wdir IGNORE NULLS) OVER wp AS wdir_v0, last_value(CASE WHEN wdir IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS wdir_t0, first_value(wdir IGNORE NULLS) OVER wf AS wdir_v1, first_value(CASE WHEN wdir IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS wdir_t1, last_value(wspd IGNORE NULLS) OVER wp AS wspd_v0, last_value(CASE WHEN wspd IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS wspd_t0, first_value(wspd IGNORE NULLS) OVER wf AS wspd_v1, first_value(CASE WHEN wspd IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS wspd_t1, last_value(pres IGNORE NULLS) OVER wp AS pres_v0, last_value(CASE WHEN pres IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS pres_t0, first_value(pres IGNORE NULLS) OVER wf AS pres_v1, first_value(CASE WHEN pres IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS pres_t1, last_value(coco IGNORE NULLS) OVER wp AS coco_v0, last_value(CASE WHEN coco IS NOT NULL THEN slot END IGNORE NULLS) OVER wp AS coco_t0, first_value(coco IGNORE NULLS) OVER wf AS coco_v1, first_value(CASE WHEN coco IS NOT NULL THEN slot END IGNORE NULLS) OVER wf AS coco_t1 FROM slots
  WINDOW wp AS (PARTITION BY city_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY city_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
interp AS (SELECT city_id, slot AS time, CASE WHEN temp_t0 IS NULL THEN NULL
            WHEN slot = temp_t0 OR temp_t1 IS NULL THEN temp_v0
            ELSE temp_v0 + (temp_v1 - temp_v0) * CAST(epoch_us(slot) - epoch_us(temp_t0) AS DOUBLE)
                 / CAST(epoch_us(temp_t1) - epoch_us(temp_t0) AS DOUBLE) END AS temp, CASE WHEN dwpt_t0 IS NULL THEN NULL
            WHEN slot = dwpt_t0 OR dwpt_t1 IS NULL THEN dwpt_v0
            ELSE dwpt_v0 + (dwpt_v1 - dwpt_v0) * CAST(epoch_us(slot) - epoch_us(dwpt_t0) AS DOUBLE)
                 / CAST(epoch_us(dwpt_t1) - epoch_us(dwpt_t0) AS DOUBLE) END AS dwpt, CASE WHEN rhum_t0 IS NULL THEN NULL
            WHEN slot = rhum_t0 OR rhum_t1 IS NULL THEN rhum_v0
            ELSE rhum_v0 + (rhum_v1 - rhum_v0) * CAST(epoch_us(slot) - epoch_us(rhum_t0) AS DOUBLE)
                 / CAST(epoch_us(rhum_t1) - epoch_us(rhum_t0) AS DOUBLE) END AS rhum, CASE WHEN prcp_t0 IS NULL THEN NULL
            WHEN slot = prcp_t0 OR prcp_t1 IS NULL THEN prcp_v0
            ELSE prcp_v0 + (prcp_v1 - prcp_v0) * CAST(epoch_us(slot) - epoch_us(prcp_t0) AS DOUBLE)
                 / CAST(epoch_us(prcp_t1) - epoch_us(prcp_t0) AS DOUBLE) END AS prcp, CASE WHEN wdir_t0 IS NULL THEN NULL
            WHEN slot = wdir_t0 OR wdir_t1 IS NULL THEN wdir_v0
            ELSE wdir_v0 + (wdir_v1 - wdir_v0) * CAST(epoch_us(slot) - epoch_us(wdir_t0) AS DOUBLE)
                 / CAST(epoch_us(wdir_t1) - epoch_us(wdir_t0) AS DOUBLE) END AS wdir, CASE WHEN wspd_t0 IS NULL THEN NULL
            WHEN slot = wspd_t0 OR wspd_t1 IS NULL THEN wspd_v0
            ELSE wspd_v0 + (wspd_v1 - wspd_v0) * CAST(epoch_us(slot) - epoch_us(wspd_t0) AS DOUBLE)
                 / CAST(epoch_us(wspd_t1) - epoch_us(wspd_t0) AS DOUBLE) END AS wspd, CASE WHEN pres_t0 IS NULL THEN NULL
            WHEN slot = pres_t0 OR pres_t1 IS NULL THEN pres_v0
            ELSE pres_v0 + (pres_v1 - pres_v0) * CAST(epoch_us(slot) - epoch_us(pres_t0) AS DOUBLE)
                 / CAST(epoch_us(pres_t1) - epoch_us(pres_t0) AS DOUBLE) END AS pres, CASE WHEN coco_t0 IS NULL THEN NULL
            WHEN slot = coco_t0 OR coco_t1 IS NULL THEN coco_v0
            ELSE coco_v0 + (coco_v1 - coco_v0) * CAST(epoch_us(slot) - epoch_us(coco_t0) AS DOUBLE)
                 / CAST(epoch_us(coco_t1) - epoch_us(coco_t0) AS DOUBLE) END AS coco FROM neigh),
aligned AS (
  SELECT i.city_id, i.time, coalesce(i.temp, 0) AS temp, coalesce(i.dwpt, 0) AS dwpt, coalesce(i.rhum, 0) AS rhum, coalesce(i.prcp, 0) AS prcp, coalesce(i.wdir, 0) AS wdir, coalesce(i.wspd, 0) AS wspd, coalesce(i.pres, 0) AS pres, coalesce(i.coco, 0) AS coco, coalesce(c.precipitacion, 0) AS gauge
  FROM interp i LEFT JOIN clean c ON c.city_id = i.city_id AND c.fecha_observacion = i.time),
enriched AS (
  SELECT city_id, time, temp, dwpt, rhum, wdir, wspd, pres, coco,
         CASE WHEN prcp - abs(gauge) >= 1 THEN prcp ELSE gauge END AS precipitacion
  FROM aligned),
hourly_agg AS (
  SELECT city_id, date_trunc('hour', time) AS hour, sum(precipitacion) AS precipitacion_h, min(precipitacion) AS precipitacion_min, max(precipitacion) AS precipitacion_max, avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, avg(rhum) AS rhum_mean, max(wspd) AS wspd_max, min(wspd) AS wspd_min, avg(wspd) AS wspd_avg, avg(wdir) AS wdir_avg, avg(dwpt) AS dwpt_avg, max(pres) AS pres_max, min(pres) AS pres_min, avg(pres) AS pres_avg, max(coco) AS coco_max
  FROM enriched GROUP BY city_id, date_trunc('hour', time)),
hourly_cal AS (SELECT *, CAST(dayofyear(hour) AS INTEGER) AS day_of_year, CAST(isodow(hour) - 1 AS INTEGER) AS day_of_week, CAST(month(hour) AS INTEGER) AS month, CAST(hour(hour) AS INTEGER) AS hour_of_day FROM hourly_agg),
hourly AS (SELECT *, sin(2 * pi() * day_of_year / 365.0) AS doy_sin, cos(2 * pi() * day_of_year / 365.0) AS doy_cos, sin(2 * pi() * day_of_week / 7.0) AS dow_sin, cos(2 * pi() * day_of_week / 7.0) AS dow_cos, sin(2 * pi() * hour_of_day / 24.0) AS hod_sin, cos(2 * pi() * hour_of_day / 24.0) AS hod_cos FROM hourly_cal),
train_rows AS (SELECT * FROM hourly WHERE hour < TIMESTAMP '2024-10-01 00:00:00'),
stats_long AS (
  SELECT 'precipitacion_min' AS measure, count(CASE WHEN NOT isnan(precipitacion_min) THEN precipitacion_min END) AS n,
    avg(CASE WHEN NOT isnan(precipitacion_min) THEN precipitacion_min END) AS mean, stddev_pop(CASE WHEN NOT isnan(precipitacion_min) THEN precipitacion_min END) AS std FROM train_rows
  UNION ALL SELECT 'precipitacion_max' AS measure, count(CASE WHEN NOT isnan(precipitacion_max) THEN precipitacion_max END) AS n,
    avg(CASE WHEN NOT isnan(precipitacion_max) THEN precipitacion_max END) AS mean, stddev_pop(CASE WHEN NOT isnan(precipitacion_max) THEN precipitacion_max END) AS std FROM train_rows
  UNION ALL SELECT 'temp_mean' AS measure, count(CASE WHEN NOT isnan(temp_mean) THEN temp_mean END) AS n,
    avg(CASE WHEN NOT isnan(temp_mean) THEN temp_mean END) AS mean, stddev_pop(CASE WHEN NOT isnan(temp_mean) THEN temp_mean END) AS std FROM train_rows
  UNION ALL SELECT 'temp_min' AS measure, count(CASE WHEN NOT isnan(temp_min) THEN temp_min END) AS n,
    avg(CASE WHEN NOT isnan(temp_min) THEN temp_min END) AS mean, stddev_pop(CASE WHEN NOT isnan(temp_min) THEN temp_min END) AS std FROM train_rows
  UNION ALL SELECT 'temp_max' AS measure, count(CASE WHEN NOT isnan(temp_max) THEN temp_max END) AS n,
    avg(CASE WHEN NOT isnan(temp_max) THEN temp_max END) AS mean, stddev_pop(CASE WHEN NOT isnan(temp_max) THEN temp_max END) AS std FROM train_rows
  UNION ALL SELECT 'rhum_mean' AS measure, count(CASE WHEN NOT isnan(rhum_mean) THEN rhum_mean END) AS n,
    avg(CASE WHEN NOT isnan(rhum_mean) THEN rhum_mean END) AS mean, stddev_pop(CASE WHEN NOT isnan(rhum_mean) THEN rhum_mean END) AS std FROM train_rows
  UNION ALL SELECT 'wspd_max' AS measure, count(CASE WHEN NOT isnan(wspd_max) THEN wspd_max END) AS n,
    avg(CASE WHEN NOT isnan(wspd_max) THEN wspd_max END) AS mean, stddev_pop(CASE WHEN NOT isnan(wspd_max) THEN wspd_max END) AS std FROM train_rows
  UNION ALL SELECT 'wspd_min' AS measure, count(CASE WHEN NOT isnan(wspd_min) THEN wspd_min END) AS n,
    avg(CASE WHEN NOT isnan(wspd_min) THEN wspd_min END) AS mean, stddev_pop(CASE WHEN NOT isnan(wspd_min) THEN wspd_min END) AS std FROM train_rows
  UNION ALL SELECT 'wspd_avg' AS measure, count(CASE WHEN NOT isnan(wspd_avg) THEN wspd_avg END) AS n,
    avg(CASE WHEN NOT isnan(wspd_avg) THEN wspd_avg END) AS mean, stddev_pop(CASE WHEN NOT isnan(wspd_avg) THEN wspd_avg END) AS std FROM train_rows
  UNION ALL SELECT 'wdir_avg' AS measure, count(CASE WHEN NOT isnan(wdir_avg) THEN wdir_avg END) AS n,
    avg(CASE WHEN NOT isnan(wdir_avg) THEN wdir_avg END) AS mean, stddev_pop(CASE WHEN NOT isnan(wdir_avg) THEN wdir_avg END) AS std FROM train_rows
  UNION ALL SELECT 'dwpt_avg' AS measure, count(CASE WHEN NOT isnan(dwpt_avg) THEN dwpt_avg END) AS n,
    avg(CASE WHEN NOT isnan(dwpt_avg) THEN dwpt_avg END) AS mean, stddev_pop(CASE WHEN NOT isnan(dwpt_avg) THEN dwpt_avg END) AS std FROM train_rows
  UNION ALL SELECT 'pres_max' AS measure, count(CASE WHEN NOT isnan(pres_max) THEN pres_max END) AS n,
    avg(CASE WHEN NOT isnan(pres_max) THEN pres_max END) AS mean, stddev_pop(CASE WHEN NOT isnan(pres_max) THEN pres_max END) AS std FROM train_rows
  UNION ALL SELECT 'pres_min' AS measure, count(CASE WHEN NOT isnan(pres_min) THEN pres_min END) AS n,
    avg(CASE WHEN NOT isnan(pres_min) THEN pres_min END) AS mean, stddev_pop(CASE WHEN NOT isnan(pres_min) THEN pres_min END) AS std FROM train_rows
  UNION ALL SELECT 'pres_avg' AS measure, count(CASE WHEN NOT isnan(pres_avg) THEN pres_avg END) AS n,
    avg(CASE WHEN NOT isnan(pres_avg) THEN pres_avg END) AS mean, stddev_pop(CASE WHEN NOT isnan(pres_avg) THEN pres_avg END) AS std FROM train_rows
  UNION ALL SELECT 'coco_max' AS measure, count(CASE WHEN NOT isnan(coco_max) THEN coco_max END) AS n,
    avg(CASE WHEN NOT isnan(coco_max) THEN coco_max END) AS mean, stddev_pop(CASE WHEN NOT isnan(coco_max) THEN coco_max END) AS std FROM train_rows
  UNION ALL SELECT 'day_of_year' AS measure, count(CASE WHEN NOT isnan(day_of_year) THEN day_of_year END) AS n,
    avg(CASE WHEN NOT isnan(day_of_year) THEN day_of_year END) AS mean, stddev_pop(CASE WHEN NOT isnan(day_of_year) THEN day_of_year END) AS std FROM train_rows
  UNION ALL SELECT 'day_of_week' AS measure, count(CASE WHEN NOT isnan(day_of_week) THEN day_of_week END) AS n,
    avg(CASE WHEN NOT isnan(day_of_week) THEN day_of_week END) AS mean, stddev_pop(CASE WHEN NOT isnan(day_of_week) THEN day_of_week END) AS std FROM train_rows
  UNION ALL SELECT 'hour_of_day' AS measure, count(CASE WHEN NOT isnan(hour_of_day) THEN hour_of_day END) AS n,
    avg(CASE WHEN NOT isnan(hour_of_day) THEN hour_of_day END) AS mean, stddev_pop(CASE WHEN NOT isnan(hour_of_day) THEN hour_of_day END) AS std FROM train_rows),
stats AS (SELECT measure, n, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM stats_long),
training AS (
  SELECT h.city_id, h.hour, CASE WHEN h.hour < TIMESTAMP '2024-10-01 00:00:00' THEN 'train' ELSE 'validation' END AS split,
         h.precipitacion_h AS precipitacion_h, CAST((CASE WHEN NOT isnan(h.precipitacion_min) THEN h.precipitacion_min END - (SELECT mean FROM stats WHERE measure = 'precipitacion_min')) / (SELECT scale FROM stats WHERE measure = 'precipitacion_min') AS DOUBLE) AS precipitacion_min, CAST((CASE WHEN NOT isnan(h.precipitacion_max) THEN h.precipitacion_max END - (SELECT mean FROM stats WHERE measure = 'precipitacion_max')) / (SELECT scale FROM stats WHERE measure = 'precipitacion_max') AS DOUBLE) AS precipitacion_max, CAST((CASE WHEN NOT isnan(h.temp_mean) THEN h.temp_mean END - (SELECT mean FROM stats WHERE measure = 'temp_mean')) / (SELECT scale FROM stats WHERE measure = 'temp_mean') AS DOUBLE) AS temp_mean, CAST((CASE WHEN NOT isnan(h.temp_min) THEN h.temp_min END - (SELECT mean FROM stats WHERE measure = 'temp_min')) / (SELECT scale FROM stats WHERE measure = 'temp_min') AS DOUBLE) AS temp_min, CAST((CASE WHEN NOT isnan(h.temp_max) THEN h.temp_max END - (SELECT mean FROM stats WHERE measure = 'temp_max')) / (SELECT scale FROM stats WHERE measure = 'temp_max') AS DOUBLE) AS temp_max, CAST((CASE WHEN NOT isnan(h.rhum_mean) THEN h.rhum_mean END - (SELECT mean FROM stats WHERE measure = 'rhum_mean')) / (SELECT scale FROM stats WHERE measure = 'rhum_mean') AS DOUBLE) AS rhum_mean, CAST((CASE WHEN NOT isnan(h.wspd_max) THEN h.wspd_max END - (SELECT mean FROM stats WHERE measure = 'wspd_max')) / (SELECT scale FROM stats WHERE measure = 'wspd_max') AS DOUBLE) AS wspd_max, CAST((CASE WHEN NOT isnan(h.wspd_min) THEN h.wspd_min END - (SELECT mean FROM stats WHERE measure = 'wspd_min')) / (SELECT scale FROM stats WHERE measure = 'wspd_min') AS DOUBLE) AS wspd_min, CAST((CASE WHEN NOT isnan(h.wspd_avg) THEN h.wspd_avg END - (SELECT mean FROM stats WHERE measure = 'wspd_avg')) / (SELECT scale FROM stats WHERE measure = 'wspd_avg') AS DOUBLE) AS wspd_avg, CAST((CASE WHEN NOT isnan(h.wdir_avg) THEN h.wdir_avg END - (SELECT mean FROM stats WHERE measure = 'wdir_avg')) / (SELECT scale FROM stats WHERE measure = 'wdir_avg') AS DOUBLE) AS wdir_avg, CAST((CASE WHEN NOT isnan(h.dwpt_avg) THEN h.dwpt_avg END - (SELECT mean FROM stats WHERE measure = 'dwpt_avg')) / (SELECT scale FROM stats WHERE measure = 'dwpt_avg') AS DOUBLE) AS dwpt_avg, CAST((CASE WHEN NOT isnan(h.pres_max) THEN h.pres_max END - (SELECT mean FROM stats WHERE measure = 'pres_max')) / (SELECT scale FROM stats WHERE measure = 'pres_max') AS DOUBLE) AS pres_max, CAST((CASE WHEN NOT isnan(h.pres_min) THEN h.pres_min END - (SELECT mean FROM stats WHERE measure = 'pres_min')) / (SELECT scale FROM stats WHERE measure = 'pres_min') AS DOUBLE) AS pres_min, CAST((CASE WHEN NOT isnan(h.pres_avg) THEN h.pres_avg END - (SELECT mean FROM stats WHERE measure = 'pres_avg')) / (SELECT scale FROM stats WHERE measure = 'pres_avg') AS DOUBLE) AS pres_avg, CAST((CASE WHEN NOT isnan(h.coco_max) THEN h.coco_max END - (SELECT mean FROM stats WHERE measure = 'coco_max')) / (SELECT scale FROM stats WHERE measure = 'coco_max') AS DOUBLE) AS coco_max, CAST((CASE WHEN NOT isnan(h.day_of_year) THEN h.day_of_year END - (SELECT mean FROM stats WHERE measure = 'day_of_year')) / (SELECT scale FROM stats WHERE measure = 'day_of_year') AS DOUBLE) AS day_of_year, CAST((CASE WHEN NOT isnan(h.day_of_week) THEN h.day_of_week END - (SELECT mean FROM stats WHERE measure = 'day_of_week')) / (SELECT scale FROM stats WHERE measure = 'day_of_week') AS DOUBLE) AS day_of_week, h.month AS month, CAST((CASE WHEN NOT isnan(h.hour_of_day) THEN h.hour_of_day END - (SELECT mean FROM stats WHERE measure = 'hour_of_day')) / (SELECT scale FROM stats WHERE measure = 'hour_of_day') AS DOUBLE) AS hour_of_day, h.doy_sin AS doy_sin, h.doy_cos AS doy_cos, h.dow_sin AS dow_sin, h.dow_cos AS dow_cos, h.hod_sin AS hod_sin, h.hod_cos AS hod_cos
  FROM hourly h),
holdout AS (
  SELECT h.city_id, h.hour, strftime(h.hour, '%Y_%m') AS period,
         h.precipitacion_h AS precipitacion_h, CAST((CASE WHEN NOT isnan(h.precipitacion_min) THEN h.precipitacion_min END - (SELECT mean FROM stats WHERE measure = 'precipitacion_min')) / (SELECT scale FROM stats WHERE measure = 'precipitacion_min') AS DOUBLE) AS precipitacion_min, CAST((CASE WHEN NOT isnan(h.precipitacion_max) THEN h.precipitacion_max END - (SELECT mean FROM stats WHERE measure = 'precipitacion_max')) / (SELECT scale FROM stats WHERE measure = 'precipitacion_max') AS DOUBLE) AS precipitacion_max, CAST((CASE WHEN NOT isnan(h.temp_mean) THEN h.temp_mean END - (SELECT mean FROM stats WHERE measure = 'temp_mean')) / (SELECT scale FROM stats WHERE measure = 'temp_mean') AS DOUBLE) AS temp_mean, CAST((CASE WHEN NOT isnan(h.temp_min) THEN h.temp_min END - (SELECT mean FROM stats WHERE measure = 'temp_min')) / (SELECT scale FROM stats WHERE measure = 'temp_min') AS DOUBLE) AS temp_min, CAST((CASE WHEN NOT isnan(h.temp_max) THEN h.temp_max END - (SELECT mean FROM stats WHERE measure = 'temp_max')) / (SELECT scale FROM stats WHERE measure = 'temp_max') AS DOUBLE) AS temp_max, CAST((CASE WHEN NOT isnan(h.rhum_mean) THEN h.rhum_mean END - (SELECT mean FROM stats WHERE measure = 'rhum_mean')) / (SELECT scale FROM stats WHERE measure = 'rhum_mean') AS DOUBLE) AS rhum_mean, CAST((CASE WHEN NOT isnan(h.wspd_max) THEN h.wspd_max END - (SELECT mean FROM stats WHERE measure = 'wspd_max')) / (SELECT scale FROM stats WHERE measure = 'wspd_max') AS DOUBLE) AS wspd_max, CAST((CASE WHEN NOT isnan(h.wspd_min) THEN h.wspd_min END - (SELECT mean FROM stats WHERE measure = 'wspd_min')) / (SELECT scale FROM stats WHERE measure = 'wspd_min') AS DOUBLE) AS wspd_min, CAST((CASE WHEN NOT isnan(h.wspd_avg) THEN h.wspd_avg END - (SELECT mean FROM stats WHERE measure = 'wspd_avg')) / (SELECT scale FROM stats WHERE measure = 'wspd_avg') AS DOUBLE) AS wspd_avg, CAST((CASE WHEN NOT isnan(h.wdir_avg) THEN h.wdir_avg END - (SELECT mean FROM stats WHERE measure = 'wdir_avg')) / (SELECT scale FROM stats WHERE measure = 'wdir_avg') AS DOUBLE) AS wdir_avg, CAST((CASE WHEN NOT isnan(h.dwpt_avg) THEN h.dwpt_avg END - (SELECT mean FROM stats WHERE measure = 'dwpt_avg')) / (SELECT scale FROM stats WHERE measure = 'dwpt_avg') AS DOUBLE) AS dwpt_avg, CAST((CASE WHEN NOT isnan(h.pres_max) THEN h.pres_max END - (SELECT mean FROM stats WHERE measure = 'pres_max')) / (SELECT scale FROM stats WHERE measure = 'pres_max') AS DOUBLE) AS pres_max, CAST((CASE WHEN NOT isnan(h.pres_min) THEN h.pres_min END - (SELECT mean FROM stats WHERE measure = 'pres_min')) / (SELECT scale FROM stats WHERE measure = 'pres_min') AS DOUBLE) AS pres_min, CAST((CASE WHEN NOT isnan(h.pres_avg) THEN h.pres_avg END - (SELECT mean FROM stats WHERE measure = 'pres_avg')) / (SELECT scale FROM stats WHERE measure = 'pres_avg') AS DOUBLE) AS pres_avg, CAST((CASE WHEN NOT isnan(h.coco_max) THEN h.coco_max END - (SELECT mean FROM stats WHERE measure = 'coco_max')) / (SELECT scale FROM stats WHERE measure = 'coco_max') AS DOUBLE) AS coco_max, CAST((CASE WHEN NOT isnan(h.day_of_year) THEN h.day_of_year END - (SELECT mean FROM stats WHERE measure = 'day_of_year')) / (SELECT scale FROM stats WHERE measure = 'day_of_year') AS DOUBLE) AS day_of_year, CAST((CASE WHEN NOT isnan(h.day_of_week) THEN h.day_of_week END - (SELECT mean FROM stats WHERE measure = 'day_of_week')) / (SELECT scale FROM stats WHERE measure = 'day_of_week') AS DOUBLE) AS day_of_week, h.month AS month, CAST((CASE WHEN NOT isnan(h.hour_of_day) THEN h.hour_of_day END - (SELECT mean FROM stats WHERE measure = 'hour_of_day')) / (SELECT scale FROM stats WHERE measure = 'hour_of_day') AS DOUBLE) AS hour_of_day, h.doy_sin AS doy_sin, h.doy_cos AS doy_cos, h.dow_sin AS dow_sin, h.dow_cos AS dow_cos, h.hod_sin AS hod_sin, h.hod_cos AS hod_cos
  FROM hourly h WHERE h.hour >= TIMESTAMP '2025-01-01 00:00:00' AND h.city_id IS NOT NULL AND h.hour IS NOT NULL AND h.precipitacion_h IS NOT NULL AND NOT isnan(h.precipitacion_h) AND h.precipitacion_min IS NOT NULL AND NOT isnan(h.precipitacion_min) AND h.precipitacion_max IS NOT NULL AND NOT isnan(h.precipitacion_max) AND h.temp_mean IS NOT NULL AND NOT isnan(h.temp_mean) AND h.temp_min IS NOT NULL AND NOT isnan(h.temp_min) AND h.temp_max IS NOT NULL AND NOT isnan(h.temp_max) AND h.rhum_mean IS NOT NULL AND NOT isnan(h.rhum_mean) AND h.wspd_max IS NOT NULL AND NOT isnan(h.wspd_max) AND h.wspd_min IS NOT NULL AND NOT isnan(h.wspd_min) AND h.wspd_avg IS NOT NULL AND NOT isnan(h.wspd_avg) AND h.wdir_avg IS NOT NULL AND NOT isnan(h.wdir_avg) AND h.dwpt_avg IS NOT NULL AND NOT isnan(h.dwpt_avg) AND h.pres_max IS NOT NULL AND NOT isnan(h.pres_max) AND h.pres_min IS NOT NULL AND NOT isnan(h.pres_min) AND h.pres_avg IS NOT NULL AND NOT isnan(h.pres_avg) AND h.coco_max IS NOT NULL AND NOT isnan(h.coco_max) AND h.day_of_year IS NOT NULL AND h.day_of_week IS NOT NULL AND h.month IS NOT NULL AND h.hour_of_day IS NOT NULL AND h.doy_sin IS NOT NULL AND NOT isnan(h.doy_sin) AND h.doy_cos IS NOT NULL AND NOT isnan(h.doy_cos) AND h.dow_sin IS NOT NULL AND NOT isnan(h.dow_sin) AND h.dow_cos IS NOT NULL AND NOT isnan(h.dow_cos) AND h.hod_sin IS NOT NULL AND NOT isnan(h.hod_sin) AND h.hod_cos IS NOT NULL AND NOT isnan(h.hod_cos))
SELECT city_id, hour, period, precipitacion_h, precipitacion_min, precipitacion_max, temp_mean, temp_min, temp_max, rhum_mean, wspd_max, wspd_min, wspd_avg, wdir_avg, dwpt_avg, pres_max, pres_min, pres_avg, coco_max, day_of_year, day_of_week, month, hour_of_day, doy_sin, doy_cos, dow_sin, dow_cos, hod_sin, hod_cos FROM holdout
