SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r]+')) AS word
  FROM messages WHERE topic = 'demo.lines' AND value IS NOT NULL)
WHERE word <> '' GROUP BY word
