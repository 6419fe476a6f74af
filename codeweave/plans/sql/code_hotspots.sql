WITH people AS (SELECT cve_entidad, anio, lower(trim(sexo)) AS s, lower(trim(edad_quinquenal)) AS e, sum(habitantes) AS h
                FROM poblacion GROUP BY ALL HAVING h > 0),
     located AS (SELECT fuente, substr(cie10_code, 1, 3) AS raiz, k.cve_entidad, anio, lower(trim(edad_quinquenal)) AS e, valor,
                        CASE lower(trim(sexo)) WHEN 'm' THEN 'masculino' WHEN 'f' THEN 'femenino' ELSE lower(trim(sexo)) END AS s
                 FROM fact_rows JOIN known_states k ON k.folded = trim(regexp_replace(lower(strip_accents(entidad_norm)), '\s+', ' ', 'g'))),
     counted AS (SELECT l.* FROM located l JOIN people USING (cve_entidad, anio, s, e)),
     rates AS (SELECT fuente, raiz, anio, s, e, sum(valor) / any_value(everyone) AS rate
               FROM counted JOIN (SELECT anio, s, e, sum(h) AS everyone FROM people GROUP BY ALL) USING (anio, s, e)
               GROUP BY fuente, raiz, anio, s, e),
     expected AS (SELECT fuente, raiz, cve_entidad, sum(rate * h) AS x FROM rates JOIN people USING (anio, s, e) GROUP BY ALL),
     observed AS (SELECT fuente, raiz, cve_entidad, sum(valor) AS o FROM counted GROUP BY ALL)
SELECT fuente, raiz, cve_entidad, CAST(coalesce(o, 0) AS BIGINT) AS observados, coalesce(x, 0) AS esperados,
       CASE WHEN x > 0 THEN coalesce(o, 0) / x END AS razon
FROM (SELECT DISTINCT fuente, raiz FROM counted) CROSS JOIN (SELECT DISTINCT cve_entidad FROM poblacion)
LEFT JOIN expected USING (fuente, raiz, cve_entidad) LEFT JOIN observed USING (fuente, raiz, cve_entidad)
