WITH ends AS (SELECT source AS code FROM kept_edges UNION SELECT target FROM kept_edges)
SELECT 'directed' AS form, (SELECT count(*) FROM ends) AS n_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT source, target FROM kept_edges)) AS n_edges
UNION ALL
SELECT 'undirected', (SELECT count(*) FROM ends), (SELECT count(*) FROM undirected)
