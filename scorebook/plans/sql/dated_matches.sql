-- Every match row with its valid days of play.
-- uses: all_matches
SELECT *,
    [
        try_cast(entry AS DATE) FOR entry IN dates
        IF regexp_full_match(entry, '\d{4}-\d{2}-\d{2}') AND entry >= '0001'
    ] AS days_played
FROM all_matches
