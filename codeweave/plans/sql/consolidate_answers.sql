WITH k AS (
  SELECT *, lower(trim(regexp_replace(pregunta, '\s+', ' ', 'g'))) AS norm_q FROM respuestas
), h AS (
  SELECT *, substr(sha256(norm_q || chr(10) || respuesta), 1, 16) AS answer_hash FROM k
)
SELECT norm_q, answer_hash, min(archivo) AS archivo,
       arg_min_null(pregunta, archivo) AS pregunta, arg_min_null(respuesta, archivo) AS respuesta,
       arg_min_null(fragmentos, archivo) AS fragmentos, arg_min_null(contexto_sql, archivo) AS contexto_sql,
       arg_min_null(archivo_datos IS NOT NULL, archivo) AS has_data, count(*) AS n_files
FROM h GROUP BY norm_q, answer_hash
