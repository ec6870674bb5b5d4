SELECT match_type_number, overs FROM t20_matches
