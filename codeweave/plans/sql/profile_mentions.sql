SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, CAST(coalesce(sum(blank), 0) AS BIGINT) AS blank_sentences,
       CAST(coalesce(sum(n) FILTER (n > 1), 0) AS BIGINT) AS dup_rows, CAST(coalesce(sum(invalid), 0) AS BIGINT) AS invalid_codes
FROM (SELECT sentence, cie10, count(*) AS n, count(*) FILTER (sentence IS NULL OR trim(sentence) = '') AS blank,
             count(*) FILTER (NOT coalesce(regexp_full_match(cie10, 'F1[0-9](\..+)?'), false)) AS invalid
      FROM raw_tags GROUP BY sentence, cie10)
