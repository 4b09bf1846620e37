WITH edges AS {follow_edges},
returned AS (SELECT follower, followed FROM edges INTERSECT SELECT followed, follower FROM edges)
SELECT account,
       (SELECT count(*) FROM edges WHERE edges.followed = account) AS followers,
       (SELECT count(*) FROM edges WHERE follower = account) AS followed,
       (SELECT count(*) FROM returned WHERE follower = account) AS mutuals
FROM (SELECT DISTINCT unnest([follower, followed]) AS account FROM edges)
