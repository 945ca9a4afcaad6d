-- series_lengths: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
u AS (SELECT DISTINCT c.city_id, date_trunc('hour', CASE WHEN regexp_matches(g.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(g.fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS hour
      FROM gauge_readings g JOIN cities c ON upper(nfc_normalize(trim(g.municipio))) = c.nc
      WHERE (CASE WHEN regexp_matches(g.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(g.fechaobservacion, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(g.valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(g.valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE)) IS NOT NULL),
h AS (SELECT city_id, count(*) AS hours FROM u GROUP BY city_id)
SELECT m.city_id, coalesce(h.hours, 0) AS hours, greatest(coalesce(h.hours, 0) - 30, 0) AS windows, coalesce(h.hours, 0) < 30 AS short
FROM municipalities m LEFT JOIN h USING (city_id)
