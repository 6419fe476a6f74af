SELECT CAST(coalesce(sum(CASE WHEN starts_with(cie10_code, 'F14') THEN valor END), 0) AS BIGINT) AS f14,
       CAST(coalesce(sum(valor), 0) AS BIGINT) AS total,
       CASE WHEN coalesce(sum(valor), 0) <> 0
            THEN 100.0 * coalesce(sum(CASE WHEN starts_with(cie10_code, 'F14') THEN valor END), 0) / sum(valor)
       END AS pct
FROM fact_rows WHERE fuente = 'defunciones' AND anio = 2015
