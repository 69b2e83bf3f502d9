WITH {{file_records}}
SELECT file_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       if(readable, coalesce(array_to_string(absent, ','), ''), NULL) AS absent_columns,
       if(readable, coalesce(array_to_string(list_sort([
           title FOR title IN header
           IF title NOT IN ('review_id', 'review_text', 'rating', 'review_date', 'user_name', 'thumbs_up',
                            'reply_content', 'bank_code', 'bank_name', 'app_id', 'source')
       ]), ','), ''), NULL) AS unknown_columns,
       if(readable, len(lines) - 1, NULL) AS records
FROM file_lines LEFT JOIN file_headers USING (file_id)
