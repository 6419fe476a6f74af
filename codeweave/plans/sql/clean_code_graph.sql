SELECT source, target, rel_type, evidence, fila, status FROM edges_clean
