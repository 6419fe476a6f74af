SELECT DISTINCT source, cie10_code
FROM (SELECT 'texto' AS source, cie10_code FROM phrases UNION ALL SELECT fuente, cie10_code FROM fact_rows)
WHERE cie10_code IS NOT NULL AND cie10_code NOT IN (SELECT code FROM nodes_clean)
