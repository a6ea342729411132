-- Day and date parts of every activity row.
SELECT id, CAST(date_time AS DATE) AS day,
       CAST(day(date_time) AS INTEGER) AS day_num,
       CAST(month(date_time) AS INTEGER) AS month_num,
       CAST(year(date_time) AS INTEGER) AS year_num
FROM user_activity_log
