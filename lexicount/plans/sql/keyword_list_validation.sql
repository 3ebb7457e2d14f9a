SELECT list_id, position, keyword, norm AS keyword_norm, status FROM checked
