SELECT cie10_code, CAST(sum(valor) AS BIGINT) AS total FROM death_rows GROUP BY cie10_code
ORDER BY total DESC, cie10_code
