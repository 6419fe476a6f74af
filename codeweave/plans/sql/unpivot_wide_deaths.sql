SELECT anio_defuncion, entidad_defuncion, edad_quinquenal, sexo, cie10_code,
       CAST(trunc(CAST(trim(txt) AS DOUBLE)) AS BIGINT) AS valor
FROM death_values WHERE regexp_full_match(trim(txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
