SELECT 'OLS_lineal' AS modelo, regr_slope(total, anio) AS pendiente, regr_intercept(total, anio) AS intercepto,
       regr_slope(total, anio) * 2017 + regr_intercept(total, anio) AS proyeccion_2017
FROM (SELECT CAST(anio AS DOUBLE) AS anio, CAST(sum(valor) AS DOUBLE) AS total FROM fact_rows
      WHERE fuente = 'defunciones' AND cie10_code = 'F10' AND anio BETWEEN 2011 AND 2016 GROUP BY 1)
