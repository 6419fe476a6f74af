SELECT source, target, count(DISTINCT rel_type) AS n FROM kept_edges WHERE rel_type IS NOT NULL
GROUP BY ALL ORDER BY n DESC, source, target LIMIT 50
