SELECT table_name, day, n_rows AS rows_before, if(day >= DATE '2025-03-13', n_rows, 0) AS rows_after
FROM {partition_by_day}
