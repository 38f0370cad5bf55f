-- Rows per user.
SELECT user_id, CAST(count(*) AS BIGINT) AS rows FROM play_log GROUP BY user_id
