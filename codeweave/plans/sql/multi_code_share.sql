SELECT count(*) AS total_sentences, count(*) FILTER (k >= 2) AS multi_code,
       coalesce(100.0 * count(*) FILTER (k >= 2) / nullif(count(*), 0), 0.0) AS pct
FROM (SELECT p.doc_id, p.sent_id, count(DISTINCT f.cie10_code) AS k
      FROM (SELECT DISTINCT sha1(cie10_code || '||' || sentence_norm) AS phrase_hash, doc_id, sent_id
            FROM clean_mentions) p
      JOIN phrases f USING (phrase_hash) GROUP BY p.doc_id, p.sent_id)
