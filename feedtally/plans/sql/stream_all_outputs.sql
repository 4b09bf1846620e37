SELECT table_name, window_start, count(*) AS n_rows, sum(cnt)::BIGINT AS total
FROM {stored_rows}
GROUP BY ALL
