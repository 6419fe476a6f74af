SELECT fuente AS scope, min(anio) AS min_year, max(anio) AS max_year FROM fact_rows GROUP BY fuente
UNION ALL
SELECT 'total', min(anio), max(anio) FROM fact_rows
