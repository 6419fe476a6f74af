WITH visits AS (SELECT DISTINCT ON (registro_id) * FROM urgencias_raw),
     months AS (SELECT s.cve_entidad, upper(substr(trim(cie10), 1, 3)) AS raiz, year(fecha_atencion) AS anio, month(fecha_atencion) AS mes,
                       CAST(sum(coalesce(valor, 0)) AS BIGINT) AS casos
                FROM visits JOIN known_states s ON s.folded = trim(regexp_replace(lower(strip_accents(entidad)), '\s+', ' ', 'g'))
                WHERE fecha_atencion IS NOT NULL AND regexp_full_match(upper(trim(cie10)), 'F1[0-9](\..+)?') GROUP BY ALL),
     past AS (SELECT m.cve_entidad, m.raiz, m.anio, m.mes, m.casos, list_sort(list(coalesce(p.casos, 0))) AS h
              FROM months m CROSS JOIN range(1, 6) r(k)
              LEFT JOIN months p ON p.cve_entidad = m.cve_entidad AND p.raiz = m.raiz AND p.mes = m.mes AND p.anio = m.anio - r.k
              WHERE m.anio >= (SELECT min(anio) + 5 FROM months) GROUP BY m.cve_entidad, m.raiz, m.anio, m.mes, m.casos)
SELECT cve_entidad, raiz, anio, mes, casos, h[2] AS q1, h[3] AS mediana, h[4] AS q3,
       CASE WHEN casos > h[4] THEN 'epidemia' WHEN casos > h[3] THEN 'alerta' WHEN casos > h[2] THEN 'seguridad' ELSE 'exito' END AS zona
FROM past
