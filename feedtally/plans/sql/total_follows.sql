SELECT total_follows AS cnt FROM {activity_totals}
