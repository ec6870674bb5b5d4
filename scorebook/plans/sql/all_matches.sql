-- Every row of the three match tables, with its format.
SELECT 'test' AS format, * FROM test_matches
UNION ALL SELECT 'odi', * FROM odi_matches
UNION ALL SELECT 't20', * FROM t20_matches
