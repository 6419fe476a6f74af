SELECT cie10_code, regr_slope(total, anio) AS pendiente,
       (arg_max(total, anio) - arg_min(total, anio)) / CAST(greatest(1, arg_min(total, anio)) AS DOUBLE)
         AS incremento_rel
FROM (SELECT cie10_code, CAST(anio AS DOUBLE) AS anio, CAST(sum(valor) AS DOUBLE) AS total FROM fact_rows
      WHERE fuente = 'defunciones' AND anio BETWEEN 2011 AND 2016 GROUP BY 1, 2)
GROUP BY cie10_code HAVING count(DISTINCT total) >= 2
ORDER BY incremento_rel DESC, pendiente DESC, cie10_code
