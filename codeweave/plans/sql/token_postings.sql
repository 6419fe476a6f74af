SELECT token, phrase_hash, count(*) AS n
FROM (SELECT phrase_hash, unnest(string_split_regex(sentence_norm, '\s+')) AS token FROM phrases)
WHERE token <> '' GROUP BY token, phrase_hash
