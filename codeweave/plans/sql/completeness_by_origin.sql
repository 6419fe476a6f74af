WITH u AS (
  SELECT 'grafo' AS origen, code AS cie10_code, CAST(NULL AS INTEGER) AS anio, CAST(NULL AS VARCHAR) AS entidad_norm,
         CAST(NULL AS VARCHAR) AS sexo, CAST(NULL AS BIGINT) AS valor, descripcion AS texto
  FROM nodes_clean
  UNION ALL SELECT 'texto', cie10_code, NULL, NULL, NULL, NULL, sentence_norm FROM clean_mentions
  UNION ALL SELECT 'sql_' || fuente, cie10_code, anio, entidad_norm, sexo, valor, NULL FROM fact_rows
)
SELECT origen, count(*) AS n_rows,
       round(100.0 * count(cie10_code) / count(*), 2) AS pct_cie10_code,
       round(100.0 * count(anio) / count(*), 2) AS pct_anio,
       round(100.0 * count(entidad_norm) / count(*), 2) AS pct_entidad_norm,
       round(100.0 * count(sexo) / count(*), 2) AS pct_sexo,
       round(100.0 * count(valor) / count(*), 2) AS pct_valor,
       round(100.0 * count(texto) / count(*), 2) AS pct_texto
FROM u GROUP BY origen
