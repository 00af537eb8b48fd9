SELECT "partition", "offset", error_message FROM routed WHERE decoded
