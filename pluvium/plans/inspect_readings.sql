-- inspect_readings: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
r AS (SELECT c.city_id, CASE WHEN regexp_matches(g.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(g.fechaobservacion, 'T', ' ') AS TIMESTAMP) END AS ts FROM gauge_readings g JOIN cities c ON upper(nfc_normalize(trim(g.municipio))) = c.nc),
m AS (SELECT city_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS rows, min(ts) AS t0, max(ts) AS t1
      FROM r WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_id, year, month, rows, sum(rows) OVER (PARTITION BY city_id) AS city_rows,
       min(t0) OVER (PARTITION BY city_id) AS first_time, max(t1) OVER (PARTITION BY city_id) AS last_time FROM m
