WITH $timeline,
users AS (
    SELECT user_id, arg_min(order_dow, sequence_no) AS cohort_dow,
           list(DISTINCT user_day // 30) AS periods, max(user_day // 30) AS last_period
    FROM timeline GROUP BY user_id
),
grid AS (
    SELECT cohort_dow, unnest(generate_series(0, max(last_period)))::INT AS period_no
    FROM users GROUP BY cohort_dow
)
SELECT cohort_dow, period_no, count(*) AS cohort_users,
       count(*) FILTER (list_contains(periods, period_no)) AS active_users,
       count(*) FILTER (last_period >= period_no) AS retained_users,
       retained_users / cohort_users AS retention_rate
FROM grid JOIN users USING (cohort_dow)
GROUP BY cohort_dow, period_no
