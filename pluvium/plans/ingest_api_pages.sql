-- ingest_api_pages: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH ok AS (SELECT * FROM api_pages WHERE status = 200),
chosen AS (SELECT municipio, page_offset, arg_min(request_id, (attempt, request_id)) AS request_id FROM ok GROUP BY municipio, page_offset),
sizes AS (
  SELECT c.municipio, c.page_offset, c.request_id,
         coalesce(CASE WHEN json_valid(p.body) AND json_type(p.body) = 'ARRAY' THEN json_array_length(p.body) END, -1) AS records
  FROM chosen c JOIN api_pages p USING (request_id)),
limits AS (SELECT municipio, min(page_limit) AS lim FROM api_pages GROUP BY municipio),
ends AS (SELECT municipio, min(page_offset) AS end_offset FROM sizes WHERE records = 0 GROUP BY municipio),
per_offset AS (SELECT municipio, page_offset, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS has_ok FROM api_pages GROUP BY municipio, page_offset),
status AS (
  SELECT l.municipio, e.end_offset,
         e.end_offset IS NOT NULL AND e.end_offset % l.lim = 0 AND
         (SELECT count(*) FROM per_offset o WHERE o.municipio = l.municipio AND o.has_ok = 1
            AND o.page_offset <= e.end_offset AND o.page_offset % l.lim = 0) = e.end_offset // l.lim + 1 AS complete
  FROM limits l LEFT JOIN ends e USING (municipio)),
take AS (
  SELECT c.request_id FROM chosen c JOIN status s USING (municipio)
  WHERE s.complete AND c.page_offset <= s.end_offset),
recs AS (
  SELECT p.request_id, from_json(p.body, '[{"fechaobservacion": "VARCHAR", "valorobservado": "VARCHAR", "municipio": "VARCHAR", "latitud": "VARCHAR", "longitud": "VARCHAR", "codigoestacion": "VARCHAR", "codigosensor": "VARCHAR", "departamento": "VARCHAR", "descripcionsensor": "VARCHAR", "nombreestacion": "VARCHAR", "unidadmedida": "VARCHAR"}]') AS r
  FROM api_pages p JOIN take USING (request_id)),
items AS (SELECT request_id, unnest(r) AS rec FROM recs),
ingested AS (
  SELECT rec.fechaobservacion AS fechaobservacion, rec.valorobservado AS valorobservado, rec.municipio AS municipio, rec.latitud AS latitud, rec.longitud AS longitud, rec.codigoestacion AS codigoestacion, rec.codigosensor AS codigosensor, rec.departamento AS departamento, rec.descripcionsensor AS descripcionsensor, rec.nombreestacion AS nombreestacion, rec.unidadmedida AS unidadmedida,
         CAST(month(CASE WHEN regexp_matches(rec.fechaobservacion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$') THEN TRY_CAST(replace(rec.fechaobservacion, 'T', ' ') AS TIMESTAMP) END) AS INTEGER) AS month
  FROM items)
SELECT fechaobservacion, valorobservado, municipio, latitud, longitud, codigoestacion, codigosensor, departamento, descripcionsensor, nombreestacion, unidadmedida, month FROM ingested
