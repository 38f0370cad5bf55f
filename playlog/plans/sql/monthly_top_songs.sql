-- The 10 most played songs of every UTC calendar month.
WITH counts AS (
  SELECT strftime(played_on AT TIME ZONE 'UTC', '%Y-%m') AS month, artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM play_log WHERE played_on IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month
                 ORDER BY play_count DESC, artist_name ASC NULLS FIRST, track_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts
)
SELECT month, rank, artist_name, track_name, play_count FROM ranked WHERE rank <= 10
