-- Shared steps: counts per root code, year, canonical state, sex group and age band.
state_counts AS (
  SELECT fuente, left(cie10_code, 3) AS raiz, anio, k.cve_entidad,
         CASE WHEN lower(sexo) IN ('masculino', 'm') THEN 'Masculino' WHEN lower(sexo) IN ('femenino', 'f') THEN 'Femenino'
              ELSE 'No especificado' END AS sexo,
         coalesce(nullif(lower(edad_quinquenal), ''), 'no especificado') AS edad_quinquenal, CAST(sum(valor) AS BIGINT) AS valor
  FROM fact_rows LEFT JOIN known_states k ON k.folded = trim(regexp_replace(lower(strip_accents(entidad_norm)), '\s+', ' ', 'g'))
  GROUP BY ALL
)
