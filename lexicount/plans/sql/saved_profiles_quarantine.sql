SELECT run_id, file_name, byte_offset, value, reason FROM (
  SELECT run_id, file_name, byte_offset, value,
    CASE
      WHEN tab = 0 THEN 'no_tab'
      WHEN len(list_filter(list_transform(string_split(rest, ','), lambda x: trim(x, ' ')), lambda x: x <> '')) = 0 THEN 'no_items'
      WHEN len(list_filter(list_transform(string_split(rest, ','), lambda x: trim(x, ' ')),
                           lambda x: x <> '' AND NOT regexp_full_match(x, '(?s).+-[0-9]+'))) > 0 THEN 'bad_item'
    END AS reason
  FROM kv WHERE stage = 'profiles'
) r WHERE reason IS NOT NULL
