WITH ranges AS (
    SELECT DISTINCT truck_id, shift_id,
           try_strptime(order_ts::DATE || ' ' || shift_start_time, '%Y-%m-%d %H:%M:%S')
               AS lower_bound,
           try_strptime(order_ts::DATE || ' ' || shift_end_time, '%Y-%m-%d %H:%M:%S') AS upper_bound
    FROM order_header
    WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT *, lead(lower_bound) OVER in_order AS next_lower_bound,
       NOT coalesce(lower_bound < upper_bound, false) AS bad_range,
       lead(true, 1, false) OVER in_order AND NOT coalesce(upper_bound <= next_lower_bound, false)
           AS overlaps_next
FROM ranges
WINDOW in_order AS (PARTITION BY truck_id ORDER BY lower_bound, upper_bound, shift_id)
QUALIFY bad_range OR overlaps_next
