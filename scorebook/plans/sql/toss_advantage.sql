-- uses: all_matches
SELECT *, toss_winner_won / decided AS win_share,
    sum(toss_winner_won) OVER anywhere / sum(decided) OVER anywhere AS format_share
FROM (
    SELECT format, venue, toss_decision, count(*) AS decided,
        count(*) FILTER (toss_winner = outcome_winner) AS toss_winner_won
    FROM all_matches
    WHERE toss_winner IS NOT NULL AND outcome_winner IS NOT NULL
    GROUP BY ALL
)
WINDOW anywhere AS (PARTITION BY format, toss_decision)
