SELECT registro_id, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor, fuente
FROM visit_records WHERE coalesce(regexp_full_match(cie10_code, 'F1[0-9](\..+)?'), false)
