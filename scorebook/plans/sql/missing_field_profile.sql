SELECT match_type, field, count(*) AS row_count, count(*) - count(entry) AS null_count,
    count(*) FILTER (entry = '') AS empty_count,
    count(DISTINCT nullif(entry, '')) AS distinct_count
FROM raw_matches
UNPIVOT INCLUDE NULLS (
    entry FOR field IN (
        season, venue, city, outcome_result, outcome_winner, event_name, event_match_number
    )
)
GROUP BY ALL
