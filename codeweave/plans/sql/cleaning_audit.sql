WITH visit_all AS (
  SELECT CAST(coalesce(anio, year(fecha_atencion)) AS INTEGER) AS anio, trim(entidad) AS entidad_norm,
         trim(edad_quinquenal) AS edad_quinquenal, trim(sexo) AS sexo, upper(trim(cie10)) AS cie10_code
  FROM urgencias_raw
), d_dups AS (
  SELECT coalesce(sum(n) FILTER (n > 1), 0) AS dup
  FROM (SELECT count(*) AS n FROM death_rows GROUP BY anio, entidad_norm, edad_quinquenal, sexo, cie10_code)
), v_dups AS (
  SELECT coalesce(sum(n) FILTER (n > 1), 0) AS dup
  FROM (SELECT count(*) AS n FROM visit_all GROUP BY anio, entidad_norm, edad_quinquenal, sexo, cie10_code)
)
SELECT 'defunciones' AS fuente, CAST((SELECT count(*) FROM death_rows) AS BIGINT) AS rows_before,
       CAST((SELECT dup FROM d_dups) AS BIGINT) AS dup_rows_before, CAST(0 AS BIGINT) AS dropped_repeat,
       CAST((SELECT count(*) FROM death_rows WHERE anio IS NULL) AS BIGINT) AS dropped_null_year,
       CAST(0 AS BIGINT) AS dropped_bad_code,
       CAST((SELECT count(*) FROM fact_rows WHERE fuente = 'defunciones') AS BIGINT) AS rows_after,
       CAST(0 AS BIGINT) AS dup_rows_after
UNION ALL
SELECT 'urgencias', (SELECT count(*) FROM visit_all), (SELECT dup FROM v_dups),
       (SELECT count(*) FROM urgencias_raw) - (SELECT count(*) FROM visit_records),
       (SELECT count(*) FROM visit_records WHERE anio IS NULL),
       (SELECT count(*) FROM visit_records
        WHERE anio IS NOT NULL AND NOT coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false)),
       (SELECT count(*) FROM fact_rows WHERE fuente = 'urgencias'), 0
