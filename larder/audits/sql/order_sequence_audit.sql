WITH steps AS (
    SELECT user_id, order_number, days_since_prior_order AS gap,
           order_number::BIGINT - lag(order_number) OVER earlier AS number_step,
           lag(order_dow::BIGINT) OVER earlier - order_dow AS days_back
    FROM order_history
    WINDOW earlier AS (PARTITION BY user_id ORDER BY order_number, order_id)
)
SELECT user_id, count(*) AS order_count,
       greatest(max(order_number), 0) - count(DISTINCT order_number) FILTER (order_number >= 1)
           AS missing_numbers,
       count(*) - count(DISTINCT order_number) AS repeated_numbers,
       count(*) FILTER (number_step = 1 AND gap BETWEEN 0 AND 29 AND gap = floor(gap)
                        AND (days_back + gap) % 7 <> 0) AS weekday_conflicts
FROM steps
GROUP BY user_id
HAVING missing_numbers + repeated_numbers + weekday_conflicts > 0
