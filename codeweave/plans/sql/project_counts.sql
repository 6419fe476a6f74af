WITH series AS (
  SELECT DISTINCT fuente, raiz, cve_entidad, sexo FROM state_counts WHERE cve_entidad IS NOT NULL AND anio BETWEEN 2011 AND 2016
), yearly AS (
  SELECT s.*, y.anio, CAST(coalesce(sum(c.valor), 0) AS DOUBLE) AS v
  FROM series s CROSS JOIN range(2011, 2017) y(anio)
  LEFT JOIN state_counts c ON (c.fuente, c.raiz, c.cve_entidad, c.sexo, c.anio) = (s.fuente, s.raiz, s.cve_entidad, s.sexo, y.anio)
  GROUP BY ALL
), fits AS (
  SELECT fuente, raiz, cve_entidad, sexo, upto, max_by(v, anio) AS ultimo, avg(v) AS media, regr_slope(v, anio) AS slope, regr_intercept(v, anio) AS base
  FROM yearly, (VALUES (2014), (2016)) u(upto) WHERE anio <= upto GROUP BY ALL
), projected AS (
  SELECT fuente, raiz, cve_entidad, sexo, upto, y.anio, unnest(['ultimo', 'media', 'lineal']) AS metodo, unnest([1, 2, 3]) AS place,
         unnest([ultimo, media, greatest(base + slope * y.anio, 0)]) AS p
  FROM fits, range(2015, 2027) y(anio) WHERE y.anio > upto
), errors AS (
  SELECT fuente, raiz, cve_entidad, sexo, metodo, place, round(avg(abs(p - v)), 6) AS error
  FROM projected JOIN yearly USING (fuente, raiz, cve_entidad, sexo, anio) WHERE upto = 2014 GROUP BY ALL
), best AS (
  SELECT * FROM errors QUALIFY row_number() OVER (PARTITION BY fuente, raiz, cve_entidad, sexo ORDER BY error, place) = 1
)
SELECT fuente, raiz, cve_entidad, sexo, CAST(anio AS INTEGER) AS anio, metodo, error, round(p, 6) AS proyeccion
FROM best JOIN projected USING (fuente, raiz, cve_entidad, sexo, metodo) WHERE upto = 2016
