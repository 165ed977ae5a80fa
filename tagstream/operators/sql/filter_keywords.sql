WITH texts AS (
  SELECT DISTINCT id, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS tokens
  FROM feed WHERE id IS NOT NULL
), phrases AS (
  SELECT phrase_id, list_filter(regexp_split_to_array(lower(phrase), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS words
  FROM track_phrases WHERE active
)
SELECT DISTINCT id, phrase_id FROM texts JOIN phrases ON len(words) > 0 AND list_has_all(tokens, words)
