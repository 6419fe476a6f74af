SELECT source AS cie10_a, target AS cie10_b, rel_type AS tipo FROM kept_edges WHERE rel_type IS NOT NULL
