-- station_10min_totals: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH d AS (SELECT DISTINCT * FROM gauge_readings),
t AS (SELECT codigoestacion, CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END AS ts, TRY_CAST(CASE WHEN regexp_matches(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) AS v FROM d)
SELECT codigoestacion, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket_start, count(v) AS readings, sum(v) AS precipitacion
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
