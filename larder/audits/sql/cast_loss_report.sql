WITH $text_cells,
judged AS (
    SELECT table_name, column_name,
           CASE WHEN cell IS NULL THEN 'null'
                WHEN NOT regexp_full_match(cell, '[0-9]+(\.[0-9]+)?') THEN 'junk'
                WHEN coalesce(
                    TRY_CAST(split_part(cell, '.', 1) AS HUGEINT)
                    > if(ends_with(column_name, '_id'), 9223372036854775807, 2147483647), true)
                    THEN 'overflow'
                WHEN regexp_matches(split_part(cell, '.', 2), '[1-9]') THEN 'fraction'
                ELSE 'exact' END AS outcome
    FROM cells
)
SELECT table_name, column_name,
       count(*) FILTER (outcome = 'null') AS null_values,
       count(*) FILTER (outcome = 'junk') AS not_numeric,
       count(*) FILTER (outcome = 'overflow') AS overflowed,
       count(*) FILTER (outcome = 'fraction') AS truncated,
       count(*) FILTER (outcome = 'exact') AS exact_values
FROM source_columns LEFT JOIN judged USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_order')
  AND column_name NOT IN ('eval_set', 'days_since_prior_order')
GROUP BY ALL
