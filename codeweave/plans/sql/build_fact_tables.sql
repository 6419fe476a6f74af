SELECT fuente, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor FROM fact_rows
