WITH event_panels AS (
    SELECT panel, 1 AS place, NULL::VARCHAR AS item, cnt
    FROM {activity_totals} UNPIVOT INCLUDE NULLS (cnt FOR panel IN (COLUMNS(*)))
    UNION ALL
    SELECT 'posts_by_language', place, label, cnt FROM {posts_by_language}
    UNION ALL
    SELECT 'posts_by_content_type', place, label, cnt FROM {posts_by_content_type}
)
SELECT unnest([true, false]) AS hide_blocked, * FROM event_panels
UNION ALL
SELECT hide_blocked, 'top_' || kind || 's', place, term, cnt FROM {term_panels}
