-- available_cities_report: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
r AS (SELECT upper(nfc_normalize(trim(municipio))) AS nc, count(*) AS rows, min(CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS t0, max(CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS t1 FROM gauge_readings GROUP BY 1)
SELECT c.city_id, c.city, coalesce(r.rows, 0) > 0 AS available, coalesce(r.rows, 0) AS rows, r.t0 AS first_time, r.t1 AS last_time
FROM cities c LEFT JOIN r USING (nc)
