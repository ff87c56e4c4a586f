WITH verdicts AS (
    SELECT customer_id, unnest([
        ('name_length', last_name, length(last_name) BETWEEN 2 AND 60),
        ('postal_length', postal_code, length(postal_code) = 5),
        ('mail_like', e_mail, e_mail LIKE '%@%.%'),
        ('mail_not_like', e_mail, NOT starts_with(e_mail, 'test+')),
        ('mail_like_any', e_mail, regexp_matches(e_mail, '\.(example|org|net)$')),
        ('name_not_like_all', first_name, first_name = trim(first_name, ' ')),
        ('phone_regex', phone_number, regexp_matches(phone_number, '^[0-9]{3}-[0-9]{3}-[0-9]{4}$')),
        ('mail_not_regex', e_mail, NOT regexp_matches(e_mail, '^NO-?REPLY@', 'i')),
        ('children_regex_any', children_count, children_count SIMILAR TO '[0-9]+|Undisclosed'),
        ('name_regex_all', first_name,
         regexp_matches(first_name, '[A-Z]') AND regexp_matches(first_name, '[a-z]')),
        ('phone_not_regex_any', phone_number,
         NOT (phone_number LIKE '000%' AND phone_number LIKE '%0000'))
    ]) AS verdict
    FROM customer_loyalty
)
SELECT verdict[1] AS check_name, customer_id, verdict[2] AS checked_value
FROM verdicts
WHERE NOT verdict[3]
