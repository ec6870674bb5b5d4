-- uses: routed_matches
SELECT format, match_id, outcome_type, if(filled, 'win', outcome_result) AS outcome_result, filled
FROM (
    SELECT *, outcome_type IS NOT NULL AND coalesce(outcome_result, '') = '' AS filled
    FROM routed_matches
)
