-- Shared steps: corpus sentences, raw tags, clean mentions (one per sentence and cleaned code) and phrases.
sentences AS (
  SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS BIGINT) AS sent_id, trim(unnest(parts)) AS sentence
  FROM (SELECT doc_id,
               string_split(regexp_replace(
                 replace(regexp_replace(regexp_replace(texto, '^\s+|\s+$', '', 'g'), '\s*\n\s*', ' ', 'g'),
                         chr(65533), ''),
                 '([.!?;:])\s+([A-ZÁÉÍÓÚÑ])', '\1' || chr(31) || '\2', 'g'), chr(31)) AS parts
        FROM corpus_docs WHERE regexp_matches(replace(texto, chr(65533), ''), '\S'))
),
raw_tags AS (
  SELECT doc_id, sent_id, sentence, arg_min(keyword, priority) AS keyword, min(priority) AS priority, code AS cie10
  FROM sentences JOIN lexico ON contains(lower(sentence), keyword)
  GROUP BY doc_id, sent_id, sentence, code
),
clean_mentions AS (
  SELECT doc_id, sent_id, sentence AS sentence_raw,
         trim(regexp_replace(regexp_replace(lower(strip_accents(sentence)), '[^\p{L}\p{N}_\s]', ' ', 'g'), '\s+', ' ', 'g'))
           AS sentence_norm,
         upper(trim(cie10)) AS cie10_code, min(priority) AS priority
  FROM raw_tags GROUP BY doc_id, sent_id, sentence, upper(trim(cie10))
  HAVING sentence_norm <> '' AND regexp_full_match(cie10_code, 'F1[0-9](\..+)?')
),
phrases AS (
  SELECT sha1(cie10_code || '||' || sentence_norm) AS phrase_hash, cie10_code,
         arg_min(sentence_raw, {'d': doc_id, 's': sent_id}) AS sentence_raw, sentence_norm, count(*) AS n_ocurrencias
  FROM clean_mentions GROUP BY cie10_code, sentence_norm
)
