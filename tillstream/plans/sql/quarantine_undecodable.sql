SELECT topic AS original_topic, "partition" AS original_partition, "offset" AS original_offset,
       key_text AS original_key, 'PersistentError' AS error_type, 'Undecodable payload' AS error_message
FROM routed WHERE NOT decoded
