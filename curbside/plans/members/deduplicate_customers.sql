SELECT * FROM customer_loyalty
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY sign_up_date DESC NULLS LAST, first_name, last_name, city, country, postal_code,
             preferred_language, gender, favourite_brand, marital_status, children_count,
             birthday_date, e_mail, phone_number
)
