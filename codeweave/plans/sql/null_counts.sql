WITH u AS (SELECT count(*) FILTER (anio IS NULL) AS anio, count(*) FILTER (entidad IS NULL) AS entidad,
                  count(*) FILTER (edad_quinquenal IS NULL) AS edad_quinquenal, count(*) FILTER (sexo IS NULL) AS sexo,
                  count(*) FILTER (fecha_atencion IS NULL) AS fecha, count(*) FILTER (valor IS NULL) AS valor
           FROM urgencias_raw),
     d AS (SELECT count(*) FILTER (anio_defuncion IS NULL) AS anio, count(*) FILTER (entidad_defuncion IS NULL) AS entidad,
                  count(*) FILTER (edad_quinquenal IS NULL) AS edad_quinquenal, count(*) FILTER (sexo IS NULL) AS sexo,
                  count(*) FILTER (fecha IS NULL) AS fecha, 0 AS valor
           FROM defunciones_raw)
SELECT f.field, CAST(f.u AS BIGINT) AS urgencias, CAST(f.d AS BIGINT) AS defunciones FROM (
  SELECT 'anio' AS field, u.anio AS u, d.anio AS d FROM u, d UNION ALL
  SELECT 'entidad', u.entidad, d.entidad FROM u, d UNION ALL
  SELECT 'edad_quinquenal', u.edad_quinquenal, d.edad_quinquenal FROM u, d UNION ALL
  SELECT 'sexo', u.sexo, d.sexo FROM u, d UNION ALL
  SELECT 'fecha', u.fecha, d.fecha FROM u, d UNION ALL
  SELECT 'valor', u.valor, d.valor FROM u, d) f
