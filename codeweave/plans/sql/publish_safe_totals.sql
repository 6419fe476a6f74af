WITH sexes AS (
  SELECT fuente, raiz, anio, cve_entidad, sexo, sum(valor) AS valor FROM state_counts GROUP BY ALL
), totals AS (
  SELECT fuente, raiz, anio, cve_entidad, sum(valor) AS valor FROM state_counts GROUP BY ALL
), units AS (
  SELECT t.*, CASE
      WHEN t.cve_entidad IS NULL THEN 'resto'
      WHEN NOT EXISTS (FROM state_counts c WHERE (c.fuente, c.raiz, c.anio, c.cve_entidad) = (t.fuente, t.raiz, t.anio, t.cve_entidad) AND c.valor BETWEEN 1 AND 4) THEN 'detalle'
      WHEN NOT EXISTS (FROM sexes c WHERE (c.fuente, c.raiz, c.anio, c.cve_entidad) = (t.fuente, t.raiz, t.anio, t.cve_entidad) AND c.valor BETWEEN 1 AND 4) THEN 'sexo'
      WHEN t.valor NOT BETWEEN 1 AND 4 THEN 'total' ELSE 'resto' END AS nivel
  FROM totals t
)
SELECT fuente, raiz, anio, cve_entidad, nivel, c.sexo, c.edad_quinquenal, c.valor
FROM units JOIN state_counts c USING (fuente, raiz, anio, cve_entidad) WHERE nivel = 'detalle'
UNION ALL
SELECT fuente, raiz, anio, cve_entidad, nivel, c.sexo, NULL, CAST(c.valor AS BIGINT)
FROM units JOIN sexes c USING (fuente, raiz, anio, cve_entidad) WHERE nivel = 'sexo'
UNION ALL
SELECT fuente, raiz, anio, cve_entidad, nivel, NULL, NULL, CAST(valor AS BIGINT) FROM units WHERE nivel = 'total'
UNION ALL
SELECT fuente, raiz, anio, NULL, 'resto', NULL, NULL, CAST(sum(valor) AS BIGINT) FROM units WHERE nivel = 'resto'
GROUP BY fuente, raiz, anio HAVING sum(valor) NOT BETWEEN 1 AND 4
