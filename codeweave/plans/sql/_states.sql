-- Shared steps: canonical states by their folded name.
known_states AS (
  SELECT trim(regexp_replace(lower(strip_accents(nombre)), '\s+', ' ', 'g')) AS folded, min(cve_entidad) AS cve_entidad
  FROM entidades GROUP BY 1 HAVING folded <> ''
)
