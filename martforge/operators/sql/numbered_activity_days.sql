-- Distinct activity days numbered 1, 2, ... ascending, a NULL day last.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS day FROM user_activity_log)
SELECT day, CAST(row_number() OVER (ORDER BY day ASC NULLS LAST) AS INTEGER) AS n FROM days
