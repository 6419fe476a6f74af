SELECT anio_defuncion, entidad_defuncion, edad_quinquenal, sexo,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[1]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F10,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[2]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F11,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[3]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F12,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[4]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F13,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[5]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F14,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[6]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F15,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[7]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F16,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[8]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[8]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F17,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[9]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[9]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F18,
       CAST(CASE WHEN regexp_full_match(trim(raw_counts[10]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trunc(CAST(trim(raw_counts[10]) AS DOUBLE)) ELSE 0 END AS BIGINT) AS F19,
       cve_entidad, fecha, entidad_defuncion_etq
FROM clean_deaths
