WITH counts AS (
    SELECT 'event_facts' AS table_name, window_start FROM {event_facts}
    UNION ALL
    SELECT kind || '_facts', window_start FROM {term_facts}
),
held AS (
    SELECT table_name, window_start + to_seconds(30 * age) AS filling, count(*) AS n
    FROM counts, range(3) AS ages(age)
    GROUP BY ALL
)
SELECT table_name, filling::DATE AS day, n AS peak_counts, filling AS peak_window
FROM held
QUALIFY row_number() OVER (PARTITION BY table_name, day ORDER BY n DESC, filling) = 1
