-- city_series_window: DuckDB SQL over the input tables, stating what the job of the same name returns.
SELECT ts AS fecha_observacion, valor, codigoestacion FROM (
  SELECT CASE WHEN regexp_matches(fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(fechaobservacion, 'T', ' ') AS TIMESTAMP) END AS ts, CASE WHEN regexp_matches(valorobservado, '^\s*[nN][aA][nN]\s*$') THEN 'NaN'::DOUBLE ELSE TRY_CAST(CASE WHEN regexp_matches(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$') THEN regexp_extract(valorobservado, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1) END AS DOUBLE) END AS valor, codigoestacion, municipio FROM gauge_readings)
WHERE upper(nfc_normalize(trim(municipio))) = upper(nfc_normalize(trim('NUEVA ARGÓLIDA D.C.')))
  AND ts > TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
