SELECT md5(concat(customer_id, '-', e_mail, '-', sign_up_date)) AS profile_key,
       customer_id AS cust_customer_id, nullif(city, '') AS cust_city,
       nullif(country, '') AS cust_country, nullif(postal_code, '') AS cust_postal_code,
       nullif(preferred_language, '') AS cust_preferred_language, nullif(gender, '') AS cust_gender,
       nullif(favourite_brand, '') AS cust_favourite_brand,
       nullif(marital_status, '') AS cust_marital_status,
       nullif(children_count, '') AS cust_children_count, sign_up_date AS cust_sign_up_date
FROM customer_loyalty
