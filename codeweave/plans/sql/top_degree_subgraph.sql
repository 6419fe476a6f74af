WITH deg AS (SELECT code, count(*) AS degree FROM (SELECT a AS code FROM undirected UNION ALL SELECT b FROM undirected)
             GROUP BY code),
     top AS (SELECT code FROM deg ORDER BY degree DESC, code LIMIT 15)
SELECT a AS code_a, b AS code_b FROM undirected WHERE a IN (SELECT code FROM top) AND b IN (SELECT code FROM top)
