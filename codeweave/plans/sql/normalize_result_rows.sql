SELECT DISTINCT trim(archivo) AS archivo, trim(pregunta) AS pregunta, trim(respuesta, E' \t\n\r') AS respuesta,
       trim(fragmentos, E' \t\n\r') AS fragmentos, trim(contexto_sql, E' \t\n\r') AS contexto_sql,
       trim(archivo_datos) AS archivo_datos
FROM respuestas
