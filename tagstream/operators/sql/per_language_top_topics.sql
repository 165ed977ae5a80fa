WITH tagged AS (
  SELECT id, arg_min({'v': lang}, (received_at, lang IS NULL, lang)).v AS lang,
         arg_min({'v': list_transform(entities.hashtags, lambda h: h.text)},
                 (received_at, entities.hashtags IS NULL, list_transform(entities.hashtags, lambda h: h.text))).v AS tags
  FROM feed WHERE id IS NOT NULL AND lang IS NOT NULL GROUP BY id
), counted AS (
  SELECT lang, hashtag, count(*) AS n
  FROM (SELECT lang, unnest(tags) AS hashtag FROM tagged)
  WHERE hashtag NOT IN ('', 'null') GROUP BY 1, 2
)
SELECT lang, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM counted)
WHERE rank <= 3
