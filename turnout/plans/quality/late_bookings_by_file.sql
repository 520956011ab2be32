WITH times AS (SELECT file_name, scheduled_day, $scheduled_at AS booked FROM appointments),
marks AS (
    SELECT file_name, max(max(booked)) OVER earlier AS newest,
        max(max(scheduled_day) FILTER (booked IS NOT NULL)) OVER earlier AS newest_before
    FROM times
    GROUP BY file_name
    WINDOW earlier AS (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_name, count(booked) AS timed_rows, newest_before, count(*) FILTER (booked < newest) AS late_rows,
    max(date_diff('second', booked, newest)) FILTER (booked < newest) AS max_late_seconds
FROM times JOIN marks USING (file_name)
GROUP BY file_name, newest_before
