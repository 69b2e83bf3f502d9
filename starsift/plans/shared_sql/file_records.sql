file_lines AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS lines,
           coalesce(len(lines) > 0 AND regexp_full_match(csv_text, '[^"]*("[^"]*"[^"]*)*'), false) AS readable
    FROM review_files
),
file_cells AS (
    SELECT file_id, (place - 1)::INTEGER AS record_no,
           [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM file_lines WHERE readable)
),
file_headers AS (
    SELECT file_id, cells AS header,
           [needed FOR needed IN ['bank_code', 'bank_name', 'rating', 'reply_content',
                                  'review_date', 'review_text', 'thumbs_up', 'user_name']
            IF NOT list_contains(cells, needed)] AS absent
    FROM file_cells
    WHERE record_no = 0
),
file_values AS (
    SELECT file_id, record_no,
           cells[list_position(header, 'review_id')] AS review_id,
           cells[list_position(header, 'review_text')] AS review_text,
           {{number cells[list_position(header, 'rating')]}} AS rating,
           cells[list_position(header, 'review_date')] AS review_date,
           cells[list_position(header, 'user_name')] AS user_name,
           {{count cells[list_position(header, 'thumbs_up')]}} AS thumbs_up,
           cells[list_position(header, 'reply_content')] AS reply_content,
           cells[list_position(header, 'bank_code')] AS bank_code,
           cells[list_position(header, 'bank_name')] AS bank_name,
           cells[list_position(header, 'app_id')] AS app_id,
           cells[list_position(header, 'source')] AS source
    FROM file_cells JOIN file_headers USING (file_id)
    WHERE record_no > 0 AND len(absent) = 0
),
file_records AS {{nulled file_values}}
