SELECT 'grafo' AS origen, 'G:' || code AS id_origen, code AS cie10_code,
       'grafo | cie10=' || code || ' | ' || coalesce(descripcion, '') AS doc_text
FROM nodes_clean
UNION ALL
SELECT 'texto', 'T:' || doc_id || ':' || sent_id, cie10_code, 'texto | cie10=' || cie10_code || ' | ' || sentence_norm
FROM clean_mentions
UNION ALL
SELECT 'sql_' || fuente, CASE WHEN fuente = 'defunciones' THEN 'D:' ELSE 'U:' END
         || coalesce(CAST(anio AS VARCHAR), '?') || ':' || coalesce(entidad_norm, '?') || ':'
         || coalesce(edad_quinquenal, '?') || ':' || coalesce(sexo, '?'),
       cie10_code, 'sql_' || fuente || ' | cie10=' || cie10_code || ' | '
FROM fact_rows
