SELECT upper(trim(cie10)) AS cie10_code, count(*) AS n_rows FROM urgencias_raw
WHERE NOT coalesce(regexp_full_match(upper(trim(cie10)), 'F1[0-9](\..+)?'), false)
GROUP BY 1
