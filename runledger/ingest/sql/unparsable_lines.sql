SELECT file_path, line_no, line FROM ${file_lines} WHERE is_watched AND NOT is_record
