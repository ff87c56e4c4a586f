WITH counts AS (
    SELECT order_channel AS channel, count(*) AS row_count FROM order_header GROUP BY 1
), expected AS (
    SELECT unnest(['counter', 'app', 'web', 'kiosk', 'phone', 'drone']) AS channel
), unexpected AS (
    FROM counts ANTI JOIN expected USING (channel)
), absent AS (
    SELECT channel, 0 FROM expected ANTI JOIN counts USING (channel)
)
SELECT 'in_set' AS check_name, * FROM unexpected
UNION ALL SELECT 'contain_set', * FROM absent
UNION ALL SELECT 'equal_set', * FROM (FROM unexpected UNION ALL FROM absent)
UNION ALL SELECT 'not_accepted', * FROM counts WHERE channel IN ('', 'null', 'test')
UNION ALL
SELECT 'most_common', *
FROM (FROM counts WHERE channel IS NOT NULL ORDER BY row_count DESC, channel LIMIT 1 OFFSET 1)
WHERE channel NOT IN ('counter', 'app')
