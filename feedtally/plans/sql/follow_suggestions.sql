WITH edges AS {follow_edges},
reached AS (
    SELECT near.follower AS account, far.followed AS candidate, count(*) AS via
    FROM edges AS near JOIN edges AS far ON far.follower = near.followed
    GROUP BY ALL
)
SELECT account,
       (row_number() OVER (PARTITION BY account ORDER BY via DESC, candidate))::INTEGER AS place,
       candidate, via
FROM reached ANTI JOIN edges ON follower = account AND followed = candidate
WHERE account <> candidate
QUALIFY place <= 10
