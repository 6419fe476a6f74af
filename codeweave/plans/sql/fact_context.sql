SELECT question_id, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor, fuente
FROM (SELECT q.question_id, f.*,
             row_number() OVER (PARTITION BY q.question_id
                                ORDER BY f.anio NULLS FIRST, f.entidad_norm NULLS FIRST, f.edad_quinquenal NULLS FIRST,
                                         f.sexo NULLS FIRST, f.cie10_code NULLS FIRST) AS r
      FROM preguntas q JOIN fact_rows f ON f.fuente = q.tabla AND starts_with(f.cie10_code, q.cie10)
      WHERE q.estrategia = 'hibrida' AND q.cie10 IS NOT NULL AND q.tabla IS NOT NULL
        AND (q.anio_ini IS NULL OR q.anio_fin IS NULL OR f.anio BETWEEN q.anio_ini AND q.anio_fin))
WHERE r <= 5000
