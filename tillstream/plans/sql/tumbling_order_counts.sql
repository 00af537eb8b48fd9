SELECT user_id, window_start, window_end, order_count FROM closed_windows
