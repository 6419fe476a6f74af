SELECT anio, cie10_code, CAST(sum(valor) AS BIGINT) AS valor, count(*) AS n_records
FROM visit_records
WHERE anio IS NOT NULL AND coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false)
GROUP BY anio, cie10_code
