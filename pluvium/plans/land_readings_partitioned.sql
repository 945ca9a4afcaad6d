-- land_readings_partitioned: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT fechaobservacion, valorobservado, municipio, latitud, longitud, codigoestacion, codigosensor, departamento, descripcionsensor, nombreestacion, unidadmedida, upper(nfc_normalize(trim(municipio))) AS city,
       CAST(year(CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS INTEGER) AS year, CAST(month(CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS INTEGER) AS month
FROM gauge_readings WHERE (CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL
