-- reading_null_counts: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT 'fechaobservacion' AS column_name, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'valorobservado' AS column_name, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(valorobservado, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'municipio' AS column_name, CAST(count(*) FILTER (WHERE (municipio) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'latitud' AS column_name, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(latitud, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'longitud' AS column_name, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(longitud, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'codigoestacion' AS column_name, CAST(count(*) FILTER (WHERE (codigoestacion) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'codigosensor' AS column_name, CAST(count(*) FILTER (WHERE (codigosensor) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'departamento' AS column_name, CAST(count(*) FILTER (WHERE (departamento) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'descripcionsensor' AS column_name, CAST(count(*) FILTER (WHERE (descripcionsensor) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'nombreestacion' AS column_name, CAST(count(*) FILTER (WHERE (nombreestacion) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'unidadmedida' AS column_name, CAST(count(*) FILTER (WHERE (unidadmedida) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
UNION ALL
SELECT 'month' AS column_name, CAST(count(*) FILTER (WHERE (month) IS NULL) AS BIGINT) AS null_count FROM gauge_readings
