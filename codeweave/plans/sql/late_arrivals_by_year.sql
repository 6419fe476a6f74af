SELECT anio, count(*) AS registros, count(*) FILTER (retraso > 365) AS tardios,
       count(*) FILTER (retraso IS NULL) AS sin_fecha,
       round(100.0 * count(*) FILTER (retraso > 365) / count(*), 2) AS pct_tardios
FROM (SELECT coalesce(anio, year(fecha_atencion)) AS anio,
             datediff('day', fecha_atencion, CAST(cargado_en AS DATE)) AS retraso
      FROM (SELECT DISTINCT registro_id, anio, entidad, edad_quinquenal, sexo, cie10, valor, fecha_atencion, cargado_en
            FROM urgencias_raw))
GROUP BY anio
