-- quarantine_bad_readings: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH cities AS (SELECT city_id, city, upper(nfc_normalize(trim(city))) AS nc FROM municipalities),
r AS (
  SELECT g.*, CASE
    WHEN (CASE WHEN regexp_matches(g.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(g.fechaobservacion, 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'bad_time'
    WHEN g.valorobservado IS NULL OR trim(g.valorobservado) = '' THEN 'missing_value'
    WHEN NOT regexp_matches(g.valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN 'bad_value'
    WHEN g.latitud IS NULL OR g.longitud IS NULL OR NOT regexp_matches(g.latitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') OR NOT regexp_matches(g.longitud, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN 'missing_coordinates'
    WHEN c.city_id IS NULL THEN 'unknown_city' END AS reason
  FROM gauge_readings g LEFT JOIN cities c ON upper(nfc_normalize(trim(g.municipio))) = c.nc)
SELECT fechaobservacion, valorobservado, municipio, latitud, longitud, codigoestacion, codigosensor, departamento, descripcionsensor, nombreestacion, unidadmedida, month, reason FROM r WHERE reason IS NOT NULL
