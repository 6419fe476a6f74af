SELECT a.code AS code_a, b.code AS code_b, arg_max(rel_type, fila) AS rel_type, arg_max_null(evidence, fila) AS evidence,
       any_value(a.descripcion) AS descripcion_a, any_value(b.descripcion) AS descripcion_b
FROM kept_edges e JOIN nodes_clean a ON a.code = least(e.source, e.target) JOIN nodes_clean b ON b.code = greatest(e.source, e.target)
WHERE e.source <> e.target GROUP BY a.code, b.code
