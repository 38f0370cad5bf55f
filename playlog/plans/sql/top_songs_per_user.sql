-- Each user's 10 most played songs, ranked without gaps.
WITH counts AS (
  SELECT user_id, artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM play_log GROUP BY user_id, artist_name, track_name
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                 ORDER BY play_count DESC, artist_name ASC NULLS FIRST, track_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts
)
SELECT user_id, rank, artist_name, track_name, play_count FROM ranked WHERE rank <= 10
