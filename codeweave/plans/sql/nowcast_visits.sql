WITH cells AS (
  SELECT left(cie10_code, 3) AS raiz, anio, greatest(year(cargado_en) - anio, 0) AS d, sum(valor) AS valor
  FROM visit_records WHERE anio BETWEEN 2010 AND 2019 AND regexp_full_match(cie10_code, 'F1[0-9](\..+)?') GROUP BY ALL
), growth AS (
  SELECT raiz, k, CASE WHEN coalesce(sum(valor) FILTER (d <= k - 1), 0) = 0 THEN 1
                       ELSE CAST(sum(valor) FILTER (d <= k) AS DOUBLE) / sum(valor) FILTER (d <= k - 1) END AS f
  FROM cells, range(1, 10) r(k) WHERE anio <= 2019 - k GROUP BY raiz, k
), known AS (
  SELECT raiz, anio, CAST(coalesce(sum(valor) FILTER (d <= 2019 - anio), 0) AS BIGINT) AS conocidos, CAST(sum(valor) AS BIGINT) AS finales
  FROM cells GROUP BY raiz, anio
)
SELECT raiz, anio, conocidos,
       conocidos * coalesce((SELECT product(f) FROM growth g WHERE g.raiz = known.raiz AND k > 2019 - known.anio), 1.0) AS estimados, finales
FROM known
