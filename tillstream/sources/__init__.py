"""Reading and writing at the edges: logs, JSON and Avro order records, the keyed output log."""
