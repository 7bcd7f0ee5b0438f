SELECT * FROM ${reading_records good_replies}
