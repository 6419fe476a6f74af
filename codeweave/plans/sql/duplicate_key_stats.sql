SELECT CAST(sum(n) AS BIGINT) AS total_rows, CAST(coalesce(sum(n) FILTER (n > 1), 0) AS BIGINT) AS dup_rows,
       count(*) FILTER (n > 1) AS dup_groups
FROM (SELECT count(*) AS n FROM urgencias_raw GROUP BY anio, entidad, edad_quinquenal, sexo, cie10)
