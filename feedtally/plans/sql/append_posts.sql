SELECT day, n_rows, chars FROM {stream_pipeline} WHERE table_name = 'posts'
