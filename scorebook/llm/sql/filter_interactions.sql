WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS filter_name,
        coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS gone
    FROM judged, steps
)
SELECT part, filter_order, step,
    count(*) FILTER (gone > step) AS kept,
    count(*) FILTER (gone = step) AS removed,
    count(*) FILTER (gone < step AND contains(failed, filter_name)) AS redundant,
    count(*) FILTER (failed = filter_name) AS unique_fails,
    count(*) FILTER (gone = step AND good) AS good_lost,
    count(*) FILTER (gone = step AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley,
    filter_name
FROM fates
GROUP BY part, filter_order, step, filter_name
