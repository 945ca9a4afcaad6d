-- align_gauge_to_weather: DuckDB SQL over the input tables, stating what the job of the same name returns.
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
  FROM aligned)
SELECT city_id, time, temp, dwpt, rhum, prcp, wdir, wspd, pres, coco, gauge FROM aligned
