SELECT "partition", "offset", epoch_ms("timestamp") - epoch_ms("timestamp") % 60000 AS window_start,
       epoch_ms("timestamp") - epoch_ms("timestamp") % 60000 + 60000 AS window_end
FROM recs
