SELECT player, count(*) AS dismissals,
    count(*) FILTER (wicket_kind = 'caught') AS catches,
    count(*) FILTER (wicket_kind = 'stumped') AS stumpings,
    count(*) FILTER (wicket_kind = 'run out') AS run_outs,
    count(DISTINCT match_id) AS matches
FROM (SELECT DISTINCT *, unnest(wicket_fielders) AS player FROM deliveries)
WHERE player <> ''
GROUP BY ALL
