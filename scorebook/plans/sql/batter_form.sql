-- uses: balls_by_format, dated_matches
WITH scores AS (
    SELECT format, batter AS player, match_id, innings, match_date,
        coalesce(sum(runs_batter), 0)::BIGINT AS runs
    FROM balls_by_format
    JOIN (
        SELECT format, match_id, min(list_min(days_played)) AS match_date
        FROM dated_matches GROUP BY ALL
    ) USING (format, match_id)
    WHERE batter IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(runs) OVER career)::BIGINT AS career_runs,
    avg(runs) OVER (career ROWS 9 PRECEDING) AS form
FROM scores
WINDOW career AS (PARTITION BY format, player ORDER BY match_date, match_id, innings)
