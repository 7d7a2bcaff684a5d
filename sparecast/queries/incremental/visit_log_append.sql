SELECT DISTINCT form_id, visit_date, seller_name, customer_name, visit_type, visit_comment, product_interest,
       needs_follow_up, CASE WHEN needs_follow_up THEN follow_up_date END AS follow_up_date
FROM visit_forms
WHERE regexp_matches(visit_comment, '[^\t-\r\x85\pZ]')
