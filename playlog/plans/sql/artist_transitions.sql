-- Consecutive plays inside sessions, counted by artist pair.
WITH ordered AS (
  SELECT played_on, artist_name AS from_artist,
         lead(played_on) OVER w AS next_on, lead(artist_name) OVER w AS to_artist
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on, artist_name NULLS FIRST, track_name NULLS FIRST)
)
SELECT from_artist, to_artist, CAST(count(*) AS BIGINT) AS transitions
FROM ordered
WHERE next_on IS NOT NULL AND epoch_us(next_on) - epoch_us(played_on) <= 1200000000
GROUP BY ALL
