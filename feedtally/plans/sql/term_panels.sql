-- The three term panels, with the blocklist on and off.
WITH totals AS (
    SELECT kind, term, sum(cnt)::BIGINT AS cnt
    FROM {stored_term_facts}
    WHERE window_start BETWEEN TIMESTAMP '2025-03-17 22:00:00' AND TIMESTAMP '2025-03-18 01:00:00'
    GROUP BY ALL
),
switched AS (
    SELECT false AS hide_blocked, * FROM totals
    UNION ALL
    SELECT true, * FROM totals AS used WHERE NOT EXISTS {covering_entries}
)
SELECT *,
       (row_number() OVER (PARTITION BY hide_blocked, kind ORDER BY cnt DESC, term))::INTEGER AS place
FROM switched
QUALIFY place <= 15
