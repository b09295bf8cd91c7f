WITH $load_text, $silver
SELECT source_set, to_timestamp(floor(epoch(_ingestion_timestamp) / 3600) * 3600) AS hour_start,
       count(*) AS line_count, count(*) FILTER (len(failed_rules) > 0) AS invalid_lines,
       invalid_lines / line_count AS invalid_share, 20 * invalid_lines > line_count AS alert
FROM checked_lines
GROUP BY source_set, hour_start
