SELECT total_reposts AS cnt FROM {activity_totals}
