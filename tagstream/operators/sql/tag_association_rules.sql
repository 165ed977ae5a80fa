, sets AS (SELECT DISTINCT tweet_key, hashtag FROM current_tags),
support AS (SELECT hashtag, count(*) AS s FROM sets GROUP BY hashtag),
pairs AS (
  SELECT a.hashtag AS antecedent, b.hashtag AS consequent, count(*) AS support
  FROM sets a JOIN sets b ON a.tweet_key = b.tweet_key AND a.hashtag <> b.hashtag GROUP BY 1, 2),
total AS (SELECT count(DISTINCT tweet_key) AS n FROM sets)
SELECT p.antecedent, p.consequent, p.support, p.support / sa.s AS confidence,
       (p.support / sa.s) * total.n / sb.s AS lift
FROM pairs p JOIN support sa ON sa.hashtag = p.antecedent JOIN support sb ON sb.hashtag = p.consequent, total
WHERE p.support >= 3 AND p.support / sa.s >= 0.2
