SELECT file_id, record_no, is_weekend AS field, ${weekend_field} AS is_weekend FROM ${csv_records}
