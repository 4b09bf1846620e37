WITH RECURSIVE links AS (
    SELECT unnest([follower, followed]) AS one, unnest([followed, follower]) AS other
    FROM {follow_edges}
),
least_reached(account, component) USING KEY (account) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.component)
    FROM least_reached AS changed
    JOIN links ON one = changed.account
    JOIN recurring.least_reached AS known ON known.account = other
    WHERE changed.component < known.component
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component) AS members FROM least_reached
