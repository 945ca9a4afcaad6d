-- resolve_city_ids: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
s AS (SELECT municipio, count(*) AS rows FROM gauge_readings GROUP BY municipio)
SELECT s.municipio, upper(nfc_normalize(trim(s.municipio))) AS normalized, c.city_id, s.rows
FROM s LEFT JOIN cities c ON upper(nfc_normalize(trim(s.municipio))) = c.nc
