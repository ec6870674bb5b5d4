-- The raw matches that have a format, with that format and its rank.
SELECT [f FOR f IN ['test', 'odi', 't20'] IF contains(lower(match_type), f)][1] AS format,
    list_position(['test', 'odi', 't20'], format) AS format_rank, *
FROM raw_matches
WHERE format IS NOT NULL
