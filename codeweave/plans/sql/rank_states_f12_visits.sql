SELECT entidad_norm, CAST(sum(valor) AS BIGINT) AS total
FROM fact_rows WHERE fuente = 'urgencias' AND starts_with(cie10_code, 'F12') AND anio = 2015
GROUP BY ALL ORDER BY total DESC, entidad_norm NULLS FIRST
