WITH expansion AS (
  SELECT root, root AS cie10_code FROM root_codes
  UNION SELECT root, subtype FROM subtype_pairs
  UNION SELECT root, related FROM related_pairs
  UNION SELECT r.root, s.subtype FROM related_pairs r JOIN subtype_pairs s ON s.root = r.related
)
SELECT e.root, e.cie10_code, f.anio, n.descripcion, CAST(sum(f.valor) AS BIGINT) AS total
FROM expansion e JOIN fact_rows f USING (cie10_code) LEFT JOIN nodes_clean n ON n.code = e.cie10_code
GROUP BY e.root, e.cie10_code, f.anio, n.descripcion
