SELECT 'cie10_nodes' AS tabla, (SELECT count(*) FROM nodos_cie10) AS rows_before,
       (SELECT count(*) FROM nodes_clean) AS rows_after, CAST(0 AS BIGINT) AS rejected
UNION ALL
SELECT 'cie10_edges', (SELECT count(*) FROM aristas_cie10), (SELECT count(*) FROM edges_clean WHERE status = 'kept'),
       (SELECT count(*) FROM edges_clean WHERE status = 'rejected')
UNION ALL
SELECT 'texto_frases', (SELECT count(*) FROM clean_mentions), (SELECT count(*) FROM phrases), 0
