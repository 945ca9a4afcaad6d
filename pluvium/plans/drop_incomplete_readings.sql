-- drop_incomplete_readings: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH t AS (SELECT CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END AS fecha_observacion, CASE WHEN regexp_matches(valorobservado, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END AS valor,
       CASE WHEN regexp_matches(latitud, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END AS latitud, CASE WHEN regexp_matches(longitud, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END AS longitud, municipio, codigoestacion, month
FROM gauge_readings)
SELECT fecha_observacion, valor, latitud, longitud, municipio, codigoestacion FROM t
WHERE fecha_observacion IS NOT NULL AND valor IS NOT NULL AND NOT isnan(valor)
  AND latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
