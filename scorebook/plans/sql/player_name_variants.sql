WITH spellings AS (
    SELECT spelling, count(*) AS uses,
        trim(regexp_replace(lower(strip_accents(spelling)), '[\s\p{Z}]+', ' ', 'g')) AS folded
    FROM (SELECT unnest([batter, bowler, non_striker]) AS spelling FROM deliveries)
    WHERE spelling IS NOT NULL
    GROUP BY spelling
)
SELECT spelling,
    first(spelling) OVER (PARTITION BY folded ORDER BY uses DESC, spelling) AS canonical,
    uses, count(*) OVER (PARTITION BY folded) AS variants
FROM spellings
QUALIFY variants > 1
