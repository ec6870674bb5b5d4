WITH RECURSIVE links AS (
    SELECT batter AS player, non_striker AS partner FROM deliveries
    UNION SELECT non_striker, batter FROM deliveries
), players AS (
    SELECT player, count(*) FILTER (partner <> player) AS partners
    FROM links WHERE player IS NOT NULL GROUP BY player
), reach (origin, player) AS (
    SELECT player, player FROM players
    UNION
    SELECT origin, partner FROM reach JOIN links USING (player) WHERE partner IS NOT NULL
)
SELECT players.*, min(reach.player) AS group_name, count(*) AS group_size
FROM players JOIN reach ON origin = players.player
GROUP BY ALL
