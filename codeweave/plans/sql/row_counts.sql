WITH u AS (
  SELECT 'grafo' AS origen FROM nodes_clean
  UNION ALL SELECT 'texto' FROM clean_mentions
  UNION ALL SELECT 'sql_' || fuente FROM fact_rows
)
SELECT name, CAST((SELECT count(*) FROM u WHERE origen = o) AS BIGINT) AS n_rows
FROM (VALUES ('fact_defunciones', 'sql_defunciones'), ('fact_urgencias', 'sql_urgencias'), ('grafo', 'grafo'),
             ('texto', 'texto'), ('sql_defunciones', 'sql_defunciones'), ('sql_urgencias', 'sql_urgencias')) v(name, o)
