SELECT * FROM {select_posts} WHERE text IS NOT NULL
