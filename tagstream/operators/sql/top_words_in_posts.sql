WITH texts AS (
  SELECT id, arg_min({'v': text}, (received_at, text IS NULL, text)).v AS text
  FROM feed WHERE id IS NOT NULL AND lang = 'en' GROUP BY id
), words AS (SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+')) AS word FROM texts)
SELECT word, count(*) AS n FROM words
WHERE word <> '' AND NOT (starts_with(word, '#') OR starts_with(word, '@') OR starts_with(word, 'http'))
GROUP BY word ORDER BY n DESC, word LIMIT 20
