SELECT edad_quinquenal, CAST(sum(valor) AS BIGINT) AS total
FROM fact_rows WHERE fuente = 'defunciones' AND starts_with(cie10_code, 'F15')
GROUP BY ALL ORDER BY total DESC, edad_quinquenal NULLS FIRST
