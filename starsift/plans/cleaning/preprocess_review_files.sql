WITH {{file_records}}, {{cleaning file_records}}
SELECT file_id, record_no, {{processed_columns}} FROM cleaned
