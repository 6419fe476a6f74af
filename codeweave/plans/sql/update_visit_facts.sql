SELECT anio, entidad_norm, edad_quinquenal, sexo, cie10_code,
       CAST(sum(valor) FILTER (cargado_en < TIMESTAMP '2019-01-01') AS BIGINT) AS valor_antes, CAST(sum(valor) AS BIGINT) AS valor_despues
FROM visit_records WHERE anio IS NOT NULL AND coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false)
GROUP BY ALL
HAVING count(*) FILTER (cargado_en >= TIMESTAMP '2019-01-01') > 0
   AND (valor_antes IS NULL OR valor_antes <> valor_despues)
