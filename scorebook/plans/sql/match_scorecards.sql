WITH balls AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY match_id, innings ORDER BY over_number NULLS LAST, delivery_in_over) AS position
    FROM (SELECT DISTINCT * FROM deliveries)
), mentions AS (
    SELECT *, 'batting' AS card,
        unnest(list_distinct([batter, non_striker, wicket_player_out])) AS player
    FROM balls
    UNION ALL
    SELECT *, 'bowling', bowler FROM balls WHERE bowler IS NOT NULL
), marked AS (
    SELECT *, card = 'bowling' OR batter IS NOT DISTINCT FROM player AS own,
        wicket_kind IS NOT NULL AND card = 'batting' AND wicket_player_out = player AS is_out
    FROM mentions
)
SELECT match_id, innings, card, player,
    row_number() OVER (
        PARTITION BY match_id, innings, card ORDER BY min(2 * position - own::INT), player)::INT AS place,
    count(*) FILTER (own) AS balls,
    coalesce(sum(if(card = 'bowling', runs_total, runs_batter)) FILTER (own), 0)::BIGINT AS runs,
    count(*) FILTER (own AND runs_batter = 4) AS fours,
    count(*) FILTER (own AND runs_batter = 6) AS sixes,
    count(wicket_kind) FILTER (is_out OR card = 'bowling') AS wickets,
    first(wicket_kind ORDER BY position, wicket_kind, bowler NULLS LAST) FILTER (is_out) AS how_out,
    first(bowler ORDER BY position, wicket_kind, bowler NULLS LAST) FILTER (is_out) AS out_bowler
FROM marked
GROUP BY match_id, innings, card, player
