SELECT file_path, record_no, len(header)::INTEGER AS header_fields,
       len(fields)::INTEGER AS record_fields,
       if(len(fields) > len(header), 'rejected', 'padded') AS outcome
FROM csv_records WHERE is_data AND len(fields) <> len(header)
