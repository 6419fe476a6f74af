SELECT cie10_code, sexo, corr(d, u) AS corr_def_urg, CAST(count(*) AS BIGINT) AS n_anios
FROM (SELECT anio, cie10_code, sexo,
             CAST(coalesce(sum(valor) FILTER (fuente = 'defunciones'), 0) AS DOUBLE) AS d,
             CAST(coalesce(sum(valor) FILTER (fuente = 'urgencias'), 0) AS DOUBLE) AS u
      FROM fact_rows WHERE sexo IS NOT NULL GROUP BY ALL)
GROUP BY cie10_code, sexo
HAVING count(DISTINCT d) > 1 AND count(DISTINCT u) > 1
ORDER BY corr_def_urg DESC, cie10_code, sexo
