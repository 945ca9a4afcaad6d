-- clean_readings: DuckDB SQL over the input tables, stating what the job of the same name returns.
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
  FROM sums s JOIN fix f USING (city_id, b) WHERE s.p IS NOT NULL)
SELECT city_id, fecha_observacion, precipitacion, latitud, longitud FROM clean
