SELECT total_likes AS cnt FROM {activity_totals}
