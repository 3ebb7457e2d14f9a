SELECT run_id, file_name, byte_offset, k AS key, rest AS value FROM kv
