SELECT table_name, window_start::DATE AS day, count(*) AS n_rows, sum(cnt)::BIGINT AS total,
       coalesce(sum(length(text)), 0)::BIGINT AS chars
FROM {stored_rows}
GROUP BY ALL
