SELECT total_posts AS cnt FROM {activity_totals}
