SELECT anio, sexo, CAST(sum(valor) AS BIGINT) AS total
FROM fact_rows
WHERE fuente = 'defunciones' AND starts_with(cie10_code, 'F10') AND anio BETWEEN 2011 AND 2016
GROUP BY ALL ORDER BY anio, sexo NULLS FIRST
