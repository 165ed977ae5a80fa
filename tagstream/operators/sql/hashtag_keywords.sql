, split AS (
  SELECT DISTINCT tweet_key, unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+')) AS word FROM current_posts
), words AS (
  SELECT * FROM split
  WHERE word <> '' AND NOT (starts_with(word, '#') OR starts_with(word, '@') OR starts_with(word, 'http'))
), tags AS (SELECT DISTINCT tweet_key, hashtag FROM current_tags
), pairs AS (SELECT hashtag, word, count(*) AS n_posts FROM tags JOIN words USING (tweet_key) GROUP BY ALL HAVING count(*) >= 2
), scored AS (
  SELECT *, n_posts * n_posts / (t.n * w.n) AS score FROM pairs
  JOIN (SELECT hashtag, count(*) AS n FROM tags GROUP BY ALL) t USING (hashtag)
  JOIN (SELECT word, count(*) AS n FROM words GROUP BY ALL) w USING (word)
)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY score DESC, n_posts DESC, word) AS rank, word, n_posts, score
FROM scored QUALIFY rank <= 5
