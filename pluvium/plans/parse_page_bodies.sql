-- parse_page_bodies: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH p AS (
  SELECT request_id, municipio, page_offset, attempt, from_json(body, '[{"fechaobservacion": "VARCHAR", "valorobservado": "VARCHAR", "municipio": "VARCHAR", "latitud": "VARCHAR", "longitud": "VARCHAR", "codigoestacion": "VARCHAR", "codigosensor": "VARCHAR", "departamento": "VARCHAR", "descripcionsensor": "VARCHAR", "nombreestacion": "VARCHAR", "unidadmedida": "VARCHAR"}]') AS r
  FROM api_pages WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT request_id, municipio, page_offset, attempt, r, unnest(range(len(r))) AS position FROM p)
SELECT request_id, municipio, page_offset, attempt, CAST(position AS INTEGER) AS position,
       r[position + 1].fechaobservacion AS fechaobservacion, r[position + 1].valorobservado AS valorobservado, r[position + 1].latitud AS latitud, r[position + 1].longitud AS longitud, r[position + 1].codigoestacion AS codigoestacion, r[position + 1].codigosensor AS codigosensor, r[position + 1].departamento AS departamento, r[position + 1].descripcionsensor AS descripcionsensor, r[position + 1].nombreestacion AS nombreestacion, r[position + 1].unidadmedida AS unidadmedida, r[position + 1].municipio AS record_municipio
FROM e
