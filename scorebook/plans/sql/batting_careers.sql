-- uses: balls_by_format
WITH scores AS (
    SELECT format, batter AS player, coalesce(sum(runs_batter), 0) AS score, count(*) AS faced
    FROM balls_by_format
    WHERE batter IS NOT NULL
    GROUP BY format, batter, match_id, innings
), outs AS (
    SELECT format, wicket_player_out AS player, count(*) AS times FROM balls_by_format GROUP BY ALL
)
SELECT format, player, count(*) AS innings, sum(score)::BIGINT AS runs, sum(faced)::BIGINT AS balls,
    max(score)::BIGINT AS highest, count(*) FILTER (score >= 100) AS hundreds,
    coalesce(times, 0) AS dismissals, runs / times AS batting_average,
    100 * runs / balls AS strike_rate
FROM scores LEFT JOIN outs USING (format, player)
GROUP BY format, player, times
