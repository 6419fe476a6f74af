WITH found AS (SELECT DISTINCT doc_id, sent_id, split_part(cie10_code, '.', 1) AS root FROM clean_mentions),
     single AS (SELECT root, count(*) AS n FROM found GROUP BY root),
     in_text AS (SELECT x.root AS code_a, y.root AS code_b, count(*) AS n
                 FROM found x JOIN found y USING (doc_id, sent_id) WHERE x.root < y.root GROUP BY ALL),
     linked AS (SELECT DISTINCT least(split_part(source, '.', 1), split_part(target, '.', 1)) AS code_a,
                       greatest(split_part(source, '.', 1), split_part(target, '.', 1)) AS code_b
                FROM kept_edges WHERE rel_type <> 'is_a/subtype_of' AND split_part(source, '.', 1) <> split_part(target, '.', 1))
SELECT code_a, code_b, linked.code_a IS NOT NULL AS in_graph, coalesce(in_text.n, 0) AS n_sentences,
       coalesce(in_text.n, 0) * (SELECT count(*) FROM sentences) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM in_text FULL JOIN linked USING (code_a, code_b)
LEFT JOIN single a ON a.root = code_a LEFT JOIN single b ON b.root = code_b
