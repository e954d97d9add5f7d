-- One market region on every raw row.
SELECT file_path, line_no, 'Chicago / CBOT' AS region FROM raw_quotes
