WITH merged AS (
    SELECT *,
        count(over_number) OVER (PARTITION BY match_id, innings, over_number, delivery_in_over)
            AS rivals
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
), checked AS (
    SELECT *,
        [
            if(over_number IS NULL, 'no_over', NULL),
            if('' NOT IN (batting_team, batter, bowler, non_striker), NULL, 'no_name'),
            if(list_count([runs_batter, runs_extras, runs_total]) < 3, 'no_runs', NULL),
            if(runs_total <> runs_batter::BIGINT + runs_extras, 'bad_total', NULL),
            if(rivals > 1, 'conflict', NULL)
        ] AS findings
    FROM merged
)
SELECT match_id, innings, over_number, delivery_in_over, batter, bowler, runs_total, copies,
    [finding FOR finding IN findings IF finding IS NOT NULL] AS faults
FROM checked
WHERE len(faults) > 0
