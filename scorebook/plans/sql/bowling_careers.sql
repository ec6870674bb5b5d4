-- uses: balls_by_format
WITH spells AS (
    SELECT format, bowler AS player, match_id, innings, count(*) AS bowled,
        coalesce(sum(runs_total), 0)::BIGINT AS conceded, count(wicket_kind) AS taken
    FROM balls_by_format
    WHERE bowler IS NOT NULL
    GROUP BY ALL
)
SELECT format, player, count(DISTINCT match_id) AS matches,
    sum(bowled)::BIGINT AS balls, sum(conceded)::BIGINT AS runs, sum(taken)::BIGINT AS wickets,
    runs / balls AS economy, runs / nullif(wickets, 0) AS bowling_average,
    max(taken) AS best_wickets, first(conceded ORDER BY taken DESC, conceded) AS best_runs
FROM spells
GROUP BY format, player
