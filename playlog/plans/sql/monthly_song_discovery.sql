-- Per user and UTC month: plays and songs heard for the first time.
WITH timed AS (
  SELECT user_id, strftime(played_on AT TIME ZONE 'UTC', '%Y-%m') AS month, artist_name, track_name, played_on
  FROM play_log WHERE played_on IS NOT NULL
), firsts AS (
  SELECT user_id, strftime(min(played_on) AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM timed GROUP BY user_id, artist_name, track_name
), new_songs AS (SELECT user_id, month, count(*) AS new_songs FROM firsts GROUP BY ALL),
volume AS (SELECT user_id, month, count(*) AS plays FROM timed GROUP BY ALL)
SELECT v.user_id, v.month, CAST(v.plays AS BIGINT) AS plays, CAST(coalesce(n.new_songs, 0) AS BIGINT) AS new_songs
FROM volume v LEFT JOIN new_songs n USING (user_id, month)
