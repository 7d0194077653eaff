SELECT feed, object_key, line_no, line_text FROM delivered_lines WHERE fields IS NULL
