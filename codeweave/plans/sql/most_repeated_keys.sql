SELECT fuente, anio, entidad_norm, sexo, cie10_code, count(*) AS n
FROM fact_rows GROUP BY ALL HAVING count(*) > 1
ORDER BY n DESC, anio DESC NULLS LAST, fuente NULLS FIRST, entidad_norm NULLS FIRST, sexo NULLS FIRST,
         cie10_code NULLS FIRST
LIMIT 200
