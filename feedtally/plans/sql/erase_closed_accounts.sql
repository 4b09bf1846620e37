WITH closed AS (
    SELECT did AS author, (doc ->> '$.account.active')::BOOLEAN AS active
    FROM {envelopes}
    WHERE kind = 'account' AND json_type(doc, '$.account.active') = 'BOOLEAN'
    QUALIFY row_number() OVER (PARTITION BY did ORDER BY time_us DESC, active) = 1 AND NOT active
),
earlier AS (WITH texts AS {posts} SELECT * FROM {days_of_texts}),
later AS (
    WITH texts AS (SELECT * FROM {posts} ANTI JOIN closed USING (author))
    SELECT * FROM {days_of_texts}
)
SELECT table_name, day, earlier.n_rows AS rows_before, coalesce(later.n_rows, 0) AS rows_after,
       earlier.total AS total_before, coalesce(later.total, 0) AS total_after
FROM earlier LEFT JOIN later USING (table_name, day)
