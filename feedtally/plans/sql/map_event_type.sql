SELECT frame_id, kind, did, time_us, operation, collection, rkey, tipo FROM {creates}
