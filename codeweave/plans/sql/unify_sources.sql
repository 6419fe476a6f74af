SELECT 'grafo' AS origen, 'G:' || code AS id_origen, code AS cie10_code, CAST(NULL AS INTEGER) AS anio,
       CAST(NULL AS VARCHAR) AS entidad_norm, CAST(NULL AS VARCHAR) AS edad_quinquenal, CAST(NULL AS VARCHAR) AS sexo,
       CAST(NULL AS BIGINT) AS valor, CAST(NULL AS VARCHAR) AS fuente, descripcion AS texto,
       'cie10_nodes.descripcion' AS campo
FROM nodes_clean
UNION ALL
SELECT 'texto', 'T:' || doc_id || ':' || sent_id, cie10_code, NULL, NULL, NULL, NULL, NULL, 'cowese', sentence_norm,
       'texto_frases.sentence_norm'
FROM clean_mentions
UNION ALL
SELECT 'sql_' || fuente, CASE WHEN fuente = 'defunciones' THEN 'D:' ELSE 'U:' END
         || coalesce(CAST(anio AS VARCHAR), '?') || ':' || coalesce(entidad_norm, '?') || ':'
         || coalesce(edad_quinquenal, '?') || ':' || coalesce(sexo, '?'),
       cie10_code, anio, entidad_norm, edad_quinquenal, sexo, valor, fuente, NULL, NULL
FROM fact_rows
