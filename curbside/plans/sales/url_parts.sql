WITH bare AS (
    SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS rest FROM pages
)
SELECT page_id, regexp_extract(replace(rest, 'android-app://', ''), '^[^/?]*') AS host,
       CASE WHEN contains(rest, '/') THEN regexp_extract(rest, '/([^?]*)', 1)
            WHEN contains(rest, '?') THEN '' ELSE rest END AS path,
       nullif(regexp_extract(url, 'utm_source=(.*?)(&|utm_source=|$)', 1, 's'), '') AS utm_source,
       nullif(regexp_extract(url, 'page=(.*?)(&|page=|$)', 1, 's'), '') AS page_param
FROM bare
