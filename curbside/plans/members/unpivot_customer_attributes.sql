SELECT customer_id::BIGINT AS customer_id, field_name, field_value
FROM (
    SELECT COLUMNS(* EXCLUDE (first_name, last_name, e_mail, phone_number))::VARCHAR
    FROM customer_loyalty
) UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (customer_id))))
