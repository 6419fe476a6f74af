SELECT cie10_code, fuente, CAST(sum(valor) AS BIGINT) AS total FROM fact_rows GROUP BY ALL
