-- Users by the month of their first play, and how many of them play in each later month.
WITH active AS (
  SELECT DISTINCT user_id, year(t) * 12 + month(t) - 1 AS month
  FROM (SELECT user_id, played_on AT TIME ZONE 'UTC' AS t FROM play_log WHERE played_on >= TIMESTAMPTZ '2002-01-01 00:00:00+00')
), cohorts AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM active
), sizes AS (
  SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, CAST(month - cohort AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (cohort) GROUP BY cohort, month
