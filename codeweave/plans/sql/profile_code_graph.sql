WITH ids AS (SELECT DISTINCT upper(trim(code)) AS id FROM nodos_cie10 WHERE code IS NOT NULL),
     e AS (SELECT upper(trim(source)) AS s, upper(trim(target)) AS t FROM aristas_cie10)
SELECT (SELECT count(*) FROM nodos_cie10) AS n_nodes,
       (SELECT count(*) FROM nodos_cie10 WHERE label IS NULL OR trim(label) = '') AS blank_labels,
       (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM e WHERE s IS NULL OR s = '' OR t IS NULL OR t = '') AS blank_end_edges,
       (SELECT count(*) FROM e WHERE s IS NOT NULL AND s <> '' AND t IS NOT NULL AND t <> ''
          AND (s NOT IN (SELECT id FROM ids) OR t NOT IN (SELECT id FROM ids))) AS unknown_end_edges
