-- uses: document_balls
SELECT * EXCLUDE (ball, wicket),
    ball ->> 'bowler' AS bowler,
    wicket ->> 'kind' AS kind,
    wicket ->> 'player_out' AS player_out,
    [fielder FOR fielder IN (wicket ->> '$.fielders[*].name') IF fielder <> ''] AS fielders,
    wicket_number = json_array_length(ball, 'wickets') AS is_last
FROM (
    SELECT *, generate_subscripts(ball -> '$.wickets[*]', 1)::INT AS wicket_number,
        unnest(ball -> '$.wickets[*]') AS wicket
    FROM document_balls
)
