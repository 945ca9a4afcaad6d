-- weather_coverage: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH r AS (SELECT city_id, time, count(*) AS copies FROM weather_hourly GROUP BY city_id, time, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco),
h AS (SELECT city_id, time, sum(copies) AS rows, count(*) AS versions FROM r GROUP BY 1, 2),
g AS (SELECT *, date_diff('hour', lag(time) OVER (PARTITION BY city_id ORDER BY time), time) AS gap FROM h)
SELECT city_id, min(time) AS first_hour, max(time) AS last_hour,
       date_diff('hour', min(time), max(time)) + 1 AS expected_hours, count(*) AS present_hours,
       date_diff('hour', min(time), max(time)) + 1 - count(*) AS missing_hours,
       CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE versions >= 2) AS conflicting_hours, coalesce(max(gap), 0) AS longest_gap_hours
FROM g GROUP BY city_id
