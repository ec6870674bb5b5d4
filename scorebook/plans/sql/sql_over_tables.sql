-- uses: all_matches
SELECT format, batting_team, count(*) AS dismissals, count(DISTINCT bowler) AS bowlers
FROM all_matches JOIN deliveries USING (match_id)
WHERE wicket_kind = 'caught'
GROUP BY ALL
