-- uses: all_matches
SELECT outcome_result, count(*) AS count, count(*) / (SELECT count(*) FROM all_matches) AS share
FROM all_matches
GROUP BY outcome_result
