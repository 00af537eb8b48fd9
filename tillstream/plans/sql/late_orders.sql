SELECT "partition", "offset", user_id, "timestamp", window_start, window_end, closed_by
FROM user_windows WHERE epoch_ms(closed_by) >= window_end
