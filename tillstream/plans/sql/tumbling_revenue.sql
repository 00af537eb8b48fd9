SELECT user_id, window_start, window_end, total_revenue FROM closed_windows
