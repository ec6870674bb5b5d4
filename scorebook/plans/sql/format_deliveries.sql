-- uses: all_matches
SELECT format, season, venue, gender, match_id, innings, over_number, delivery_in_over,
    batting_team, batter, bowler, runs_batter, runs_total, wicket_kind
FROM deliveries JOIN all_matches USING (match_id)
