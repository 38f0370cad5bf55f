-- Plays per user and UTC hour of the day.
SELECT user_id, CAST(hour(played_on AT TIME ZONE 'UTC') AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays
FROM play_log WHERE played_on IS NOT NULL GROUP BY 1, 2
