-- Shared steps: cleaned wide deaths, long deaths, conformed visit records, fact rows.
clean_deaths AS (
  SELECT anio_defuncion, entidad_defuncion, edad_quinquenal, sexo,
         [F10, F11, F12, F13, F14, F15, F16, F17, F18, F19] AS raw_counts,
         cve_entidad,
         CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(fecha), '%Y-%m-%d') AS DATE) END AS fecha,
         entidad_defuncion_etq
  FROM defunciones_raw
),
death_values AS (
  SELECT anio_defuncion, entidad_defuncion, edad_quinquenal, sexo, fecha,
         unnest(['F10', 'F11', 'F12', 'F13', 'F14', 'F15', 'F16', 'F17', 'F18', 'F19']) AS cie10_code,
         unnest(raw_counts) AS txt
  FROM clean_deaths
),
death_rows AS (
  SELECT 'defunciones' AS fuente,
         CAST(coalesce(anio_defuncion, year(fecha)) AS INTEGER) AS anio,
         trim(entidad_defuncion) AS entidad_norm, trim(edad_quinquenal) AS edad_quinquenal,
         trim(sexo) AS sexo, cie10_code,
         CASE WHEN regexp_full_match(trim(txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trunc(CAST(trim(txt) AS DOUBLE)) AS BIGINT) ELSE 0 END AS valor
  FROM death_values
),
visit_records AS (
  SELECT registro_id, 'urgencias' AS fuente,
         CAST(coalesce(anio, year(fecha_atencion)) AS INTEGER) AS anio,
         trim(entidad) AS entidad_norm, trim(edad_quinquenal) AS edad_quinquenal, trim(sexo) AS sexo,
         upper(trim(cie10)) AS cie10_code, CAST(coalesce(valor, 0) AS BIGINT) AS valor, cargado_en
  FROM urgencias_raw
  QUALIFY row_number() OVER (PARTITION BY registro_id) = 1
),
fact_rows AS (
  SELECT fuente, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, CAST(sum(valor) AS BIGINT) AS valor
  FROM (SELECT fuente, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor FROM death_rows
        UNION ALL
        SELECT fuente, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor FROM visit_records
        WHERE coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false))
  WHERE anio IS NOT NULL
  GROUP BY ALL
)
