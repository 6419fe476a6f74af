-- Shared steps: clean vertices (first row per code) and distinct edges with their status.
nodes_clean AS (
  SELECT upper(trim(code)) AS code,
         arg_min_null(trim(regexp_replace(strip_accents(label), '\s+', ' ', 'g')), fila) AS descripcion,
         arg_min_null(level, fila) AS level, arg_min_null(upper(trim(parent)), fila) AS parent,
         arg_min_null(category, fila) AS category
  FROM nodos_cie10 GROUP BY 1
),
edges_clean AS (
  SELECT e.*, CASE WHEN s.code IS NOT NULL AND t.code IS NOT NULL THEN 'kept' ELSE 'rejected' END AS status
  FROM (SELECT upper(trim(source)) AS source, upper(trim(target)) AS target,
               CASE WHEN relation IS NULL OR trim(relation) = '' THEN 'UNSPECIFIED' ELSE trim(relation) END AS rel_type,
               arg_min_null(evidence, fila) AS evidence, min(fila) AS fila
        FROM aristas_cie10 GROUP BY 1, 2, 3) e
  LEFT JOIN nodes_clean s ON e.source = s.code
  LEFT JOIN nodes_clean t ON e.target = t.code
),
kept_edges AS (SELECT source, target, rel_type, evidence, fila FROM edges_clean WHERE status = 'kept'),
undirected AS (SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b
               FROM kept_edges WHERE source <> target),
root_codes AS (SELECT code AS root FROM nodes_clean WHERE level = 1),
subtype_pairs AS (SELECT DISTINCT source AS root, target AS subtype FROM kept_edges
                  WHERE rel_type = 'is_a/subtype_of' AND source IN (SELECT root FROM root_codes)),
related_pairs AS (SELECT DISTINCT source AS root, target AS related FROM kept_edges
                  WHERE rel_type <> 'is_a/subtype_of' AND NOT contains(target, '.')
                    AND source IN (SELECT root FROM root_codes))
