SELECT cie10_code, entidad_norm, CAST(sum(valor) AS BIGINT) AS total
FROM fact_rows GROUP BY ALL
ORDER BY total DESC, cie10_code NULLS FIRST, entidad_norm NULLS FIRST LIMIT 50
