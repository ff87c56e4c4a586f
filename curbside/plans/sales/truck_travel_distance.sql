WITH stops AS (
    SELECT DISTINCT truck_id, order_ts, place.location_id, radians(latitude) AS lat,
           radians(longitude) AS lon
    FROM order_header JOIN pos_location AS place ON place.location_id = order_header.location_id
    WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL AND latitude + longitude IS NOT NULL
), legs AS (
    SELECT truck_id, order_ts, location_id != lag(location_id) OVER route AS moved,
           2 * 3961 * asin(sqrt(
               sin((lat - lag(lat) OVER route) / 2) ** 2
               + cos(lat) * cos(lag(lat) OVER route) * sin((lon - lag(lon) OVER route) / 2) ** 2
           )) AS length
    FROM stops
    WINDOW route AS (PARTITION BY truck_id ORDER BY order_ts, location_id)
)
SELECT truck_id, order_ts::DATE AS order_date, count(*) AS stops, count(*) FILTER (moved) AS moves,
       coalesce(sum(length), 0) AS miles, miles * 1.60934 AS km
FROM legs
GROUP BY 1, 2
