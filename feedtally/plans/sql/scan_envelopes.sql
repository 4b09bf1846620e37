SELECT frame_id, received_at, payload FROM {envelopes} WHERE collection IN {collections}
