WITH geotagged AS (
  SELECT id, arg_min({'v': geo}, (received_at, geo IS NULL, geo)).v AS geo,
         arg_min({'v': "user".id}, (received_at, "user".id IS NULL, "user".id)).v AS uid
  FROM feed WHERE id IS NOT NULL AND geo IS NOT NULL GROUP BY id
), marked AS (
  SELECT g.*, EXISTS (SELECT 1 FROM feed n WHERE n.scrub_geo.user_id = g.uid
                                              AND n.scrub_geo.up_to_status_id >= g.id) AS scrubbed
  FROM geotagged g
)
SELECT id, CASE WHEN NOT scrubbed THEN geo.latitude END AS latitude,
       CASE WHEN NOT scrubbed THEN geo.longitude END AS longitude, scrubbed
FROM marked
