SELECT run_id, file_name, byte_offset, value, reason FROM count_checks WHERE reason IS NOT NULL
