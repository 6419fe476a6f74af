SELECT cie10_code,
       CAST(coalesce(sum(valor) FILTER (anio = 2011), 0) AS BIGINT) AS total_2011,
       CAST(coalesce(sum(valor) FILTER (anio = 2016), 0) AS BIGINT) AS total_2016,
       CAST(coalesce(sum(valor) FILTER (anio = 2016), 0) - coalesce(sum(valor) FILTER (anio = 2011), 0) AS BIGINT)
         AS incremento
FROM fact_rows
WHERE fuente = 'defunciones' AND anio BETWEEN 2011 AND 2016
  AND EXISTS (SELECT 1 FROM fact_rows WHERE fuente = 'defunciones' AND anio = 2011)
  AND EXISTS (SELECT 1 FROM fact_rows WHERE fuente = 'defunciones' AND anio = 2016)
GROUP BY cie10_code ORDER BY incremento DESC, cie10_code LIMIT 10
