SELECT column_name, lower(spelling) AS lower_value, list_sort(list(DISTINCT spelling)) AS spellings,
       count(DISTINCT spelling) AS spelling_count, count(*) AS row_count
FROM (
    UNPIVOT customer_loyalty ON first_name, city, country, gender, e_mail
    INTO NAME column_name VALUE spelling
)
GROUP BY 1, 2
HAVING spelling_count > 1
