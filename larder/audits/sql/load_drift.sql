WITH $load_text, $silver,
watched(column_name, place, top) AS (
    VALUES ('order_dow', 1, 6), ('order_hour_of_day', 2, 23), ('days_since_prior_order', 3, 30)
),
timings(side, timing) AS (
    SELECT 'history', [order_dow, order_hour_of_day, days_since_prior_order] FROM order_history
    UNION ALL
    SELECT 'load', [order_dow, order_hour_of_day, days_since_prior_order] FROM typed_orders
),
binned AS (
    SELECT side, column_name,
           if(floor(timing[place]) BETWEEN 0 AND top, floor(timing[place]), -1)::BIGINT AS bin
    FROM timings, watched
),
counts AS (
    SELECT column_name, bin, count(*) FILTER (side = 'history') AS in_history,
           count(*) FILTER (side = 'load') AS in_load
    FROM (SELECT column_name, unnest(generate_series(-1, top)) AS bin FROM watched)
    LEFT JOIN binned USING (column_name, bin)
    GROUP BY ALL
),
shares AS (
    SELECT *, (in_history + 1) / sum(in_history + 1) OVER (PARTITION BY column_name) AS p,
           (in_load + 1) / sum(in_load + 1) OVER (PARTITION BY column_name) AS q
    FROM counts
)
SELECT column_name, sum(in_history)::BIGINT AS history_rows, sum(in_load)::BIGINT AS load_rows,
       sum((q - p) * ln(q / p)) AS stability_index, max(abs(q - p)) AS max_share_gap
FROM shares
GROUP BY ALL
