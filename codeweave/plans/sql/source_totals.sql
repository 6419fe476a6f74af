SELECT fuente, count(*) AS n_rows, CAST(coalesce(sum(valor), 0) AS BIGINT) AS total_valor FROM fact_rows GROUP BY fuente
