WITH $stored_silver, $marts,
gaps AS (
    SELECT retention_segment, floor(days_since_prior_order) AS gap
    FROM order_history JOIN retention_metrics USING (user_id)
    WHERE days_since_prior_order BETWEEN 0 AND 30
)
SELECT retention_segment, day_no::INT AS day_no, count(*) FILTER (gap >= day_no) AS at_risk,
       count(*) FILTER (gap = day_no) AS returned, returned / nullif(at_risk, 0) AS hazard,
       avg((gap > day_no)::INT) AS survival
FROM gaps, range(30) AS days(day_no)
GROUP BY retention_segment, day_no
