WITH RECURSIVE edges AS {follow_edges},
reached(account, origin, hops) USING KEY (account) AS (
    (SELECT followed, followed, 0 FROM edges GROUP BY followed ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT DISTINCT follower, origin, hops + 1
    FROM reached JOIN edges ON followed = account
    WHERE follower NOT IN (SELECT account FROM recurring.reached)
)
SELECT * FROM reached
