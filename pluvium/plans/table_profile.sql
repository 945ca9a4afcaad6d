-- table_profile: DuckDB SQL over the input tables, stating what the job of the same name returns.
WITH counts AS (
  SELECT 'gauge_readings' AS table_name, 'fechaobservacion' AS column_name, count(*) AS rows, count(fechaobservacion) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'valorobservado' AS column_name, count(*) AS rows, count(valorobservado) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'municipio' AS column_name, count(*) AS rows, count(municipio) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'latitud' AS column_name, count(*) AS rows, count(latitud) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'longitud' AS column_name, count(*) AS rows, count(longitud) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'codigoestacion' AS column_name, count(*) AS rows, count(codigoestacion) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'codigosensor' AS column_name, count(*) AS rows, count(codigosensor) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'departamento' AS column_name, count(*) AS rows, count(departamento) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'descripcionsensor' AS column_name, count(*) AS rows, count(descripcionsensor) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'nombreestacion' AS column_name, count(*) AS rows, count(nombreestacion) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'unidadmedida' AS column_name, count(*) AS rows, count(unidadmedida) AS non_null FROM gauge_readings
  UNION ALL SELECT 'gauge_readings' AS table_name, 'month' AS column_name, count(*) AS rows, count(month) AS non_null FROM gauge_readings
  UNION ALL SELECT 'weather_hourly' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(city_id) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'time' AS column_name, count(*) AS rows, count(time) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'temp' AS column_name, count(*) AS rows, count(temp) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'dwpt' AS column_name, count(*) AS rows, count(dwpt) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'rhum' AS column_name, count(*) AS rows, count(rhum) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'prcp' AS column_name, count(*) AS rows, count(prcp) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'snow' AS column_name, count(*) AS rows, count(snow) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'wdir' AS column_name, count(*) AS rows, count(wdir) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'wspd' AS column_name, count(*) AS rows, count(wspd) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'wpgt' AS column_name, count(*) AS rows, count(wpgt) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'pres' AS column_name, count(*) AS rows, count(pres) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'tsun' AS column_name, count(*) AS rows, count(tsun) AS non_null FROM weather_hourly
  UNION ALL SELECT 'weather_hourly' AS table_name, 'coco' AS column_name, count(*) AS rows, count(coco) AS non_null FROM weather_hourly),
meta AS (SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                 WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name IN ('gauge_readings', 'weather_hourly'))
SELECT m.table_name, m.column_name, m.position, m.data_type, c.rows, c.non_null FROM meta m JOIN counts c USING (table_name, column_name)
