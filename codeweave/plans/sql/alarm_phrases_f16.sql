SELECT phrase_hash, cie10_code, sentence_norm, n_ocurrencias FROM phrases
WHERE starts_with(cie10_code, 'F16')
  AND (contains(sentence_norm, 'alarma') OR contains(sentence_norm, 'sobredosis') OR contains(sentence_norm, 'convuls')
       OR contains(sentence_norm, 'intoxic') OR contains(sentence_norm, 'abstinen'))
