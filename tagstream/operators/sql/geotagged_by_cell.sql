WITH facts AS (
  SELECT id, arg_min({'v': geo}, (received_at, geo IS NULL, geo)).v AS geo
  FROM feed WHERE id IS NOT NULL AND geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL GROUP BY id
)
SELECT CAST(floor(geo.latitude) AS INTEGER) AS cell_lat, CAST(floor(geo.longitude) AS INTEGER) AS cell_lon,
       count(*) AS n
FROM facts GROUP BY 1, 2
