WITH per AS (
  SELECT trim(regexp_replace(strip_accents(lower(entidad)), '\s+', ' ', 'g')) AS clave, entidad AS variante,
         count(*) AS n_rows
  FROM (SELECT entidad FROM urgencias_raw UNION ALL SELECT entidad_defuncion FROM defunciones_raw)
  WHERE entidad IS NOT NULL GROUP BY ALL
)
SELECT clave, variante, n_rows, count(*) OVER (PARTITION BY clave) AS n_variantes FROM per
QUALIFY count(*) OVER (PARTITION BY clave) > 1
