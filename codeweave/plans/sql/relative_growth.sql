SELECT cie10_code, t0, t1, (t1 - t0) / CAST(t0 AS DOUBLE) AS incremento
FROM (SELECT cie10_code,
             CAST(coalesce(sum(valor) FILTER (anio = 2011), 0) AS BIGINT) AS t0,
             CAST(coalesce(sum(valor) FILTER (anio = 2016), 0) AS BIGINT) AS t1,
             count(*) FILTER (anio = 2011) AS n0, count(*) FILTER (anio = 2016) AS n1
      FROM fact_rows WHERE anio IN (2011, 2016) GROUP BY cie10_code)
WHERE n0 > 0 AND n1 > 0 AND t0 > 0
ORDER BY incremento DESC, cie10_code LIMIT 10
