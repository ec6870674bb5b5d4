-- uses: document_balls
SELECT * EXCLUDE (ball),
    ball ->> 'batter' AS batter,
    ball ->> 'bowler' AS bowler,
    ball ->> 'non_striker' AS non_striker,
    (ball ->> '$.runs.batter')::INT AS runs_batter,
    (ball ->> '$.runs.extras')::INT AS runs_extras,
    (ball ->> '$.runs.total')::INT AS runs_total,
    ball ->> '$.wickets[#-1].kind' AS wicket_kind,
    ball ->> '$.wickets[#-1].player_out' AS wicket_player_out,
    CASE WHEN json_array_length(ball, 'wickets') > 0 THEN
        [fielder FOR fielder IN (ball ->> '$.wickets[#-1].fielders[*].name') IF fielder <> '']
    END AS wicket_fielders
FROM document_balls
