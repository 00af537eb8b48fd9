SELECT user_id, window_start, window_end, order_count, total_revenue FROM closed_windows
WHERE window_end >= epoch_ms(TIMESTAMPTZ '2025-03-17 00:00:00+00') - 86400000
