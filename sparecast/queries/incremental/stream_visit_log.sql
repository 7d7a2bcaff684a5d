-- uses: visit_log_append
SELECT f.seller_name, last_day(f.visit_date) AS month,
       count(logged.form_id) AS accepted, count(*) - count(logged.form_id) AS rejected,
       count(*) FILTER (logged.needs_follow_up) AS follow_ups, max(logged.follow_up_date) AS last_follow_up
FROM (SELECT DISTINCT form_id, seller_name, visit_date FROM visit_forms) f
LEFT JOIN visit_log_append logged ON logged.form_id = f.form_id
GROUP BY ALL
