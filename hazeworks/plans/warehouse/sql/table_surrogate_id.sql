SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS id FROM ${csv_records}
