WITH timed AS (
    SELECT order_id, served_ts, try_strptime(served_ts, '%Y-%m-%d %H:%M:%S') AS served,
           if(served::VARCHAR = served_ts, date_diff('second', order_ts, served), NULL)
               AS wait_seconds
    FROM order_header WHERE order_ts IS NOT NULL AND served_ts IS NOT NULL
)
SELECT order_id, served_ts, wait_seconds,
       CASE WHEN wait_seconds < 0 THEN 'before_order' WHEN wait_seconds > 1200 THEN 'too_slow'
            WHEN wait_seconds IS NULL THEN 'unreadable' END AS reason
FROM timed
WHERE reason IS NOT NULL
