SELECT code, descripcion, level, parent, category FROM nodes_clean
