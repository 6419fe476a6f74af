SELECT sexo, count(*) FILTER (t = 'd') AS defunciones, count(*) FILTER (t = 'u') AS urgencias
FROM (SELECT upper(trim(sexo)) AS sexo, 'd' AS t FROM defunciones_raw
      UNION ALL SELECT upper(trim(sexo)), 'u' FROM urgencias_raw)
GROUP BY sexo
