-- page_fetch_audit: DuckDB SQL over the input tables, stating what the job of the same name returns.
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
counts AS (SELECT municipio, count(*) AS requests, count(*) FILTER (WHERE status = 429) AS throttled,
                  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, count(DISTINCT page_offset) AS pages
           FROM api_pages GROUP BY municipio),
failed AS (SELECT municipio, count(*) FILTER (WHERE has_ok = 0) AS failed_pages FROM per_offset GROUP BY municipio),
recs AS (SELECT z.municipio, sum(greatest(z.records, 0)) AS records FROM sizes z JOIN status s USING (municipio)
         WHERE s.end_offset IS NULL OR z.page_offset <= s.end_offset GROUP BY z.municipio)
SELECT c.municipio, c.requests, c.throttled, c.server_errors, c.pages, f.failed_pages,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records, coalesce(s.complete, false) AS complete
FROM counts c JOIN failed f USING (municipio) JOIN status s USING (municipio) LEFT JOIN recs r USING (municipio)
