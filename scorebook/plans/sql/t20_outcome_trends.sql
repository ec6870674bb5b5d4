SELECT season,
    count(*) FILTER (outcome_result = 'win') AS win,
    count(*) FILTER (outcome_result = 'tie') AS tie,
    count(*) FILTER (outcome_result = 'draw') AS draw,
    count(*) FILTER (outcome_result = 'no result') AS no_result,
    count(*) - count(outcome_result) AS "unknown",
    count(outcome_result) - win - tie - draw - no_result AS other
FROM t20_matches
GROUP BY season
ORDER BY season NULLS FIRST
