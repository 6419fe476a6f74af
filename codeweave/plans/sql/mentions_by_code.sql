SELECT cie10_code, CAST(sum(coalesce(n_ocurrencias, 1)) AS BIGINT) AS n FROM phrases GROUP BY cie10_code
ORDER BY n DESC, cie10_code
