SELECT registro_id,
       CASE WHEN anio IS NULL THEN 'null_year' ELSE 'bad_code' END AS reason,
       cie10_code AS cie10, anio, cargado_en
FROM visit_records
WHERE anio IS NULL OR NOT coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false)
