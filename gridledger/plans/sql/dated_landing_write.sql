SELECT 'unit_dispatch/' || regexp_extract(source_file_name, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$', 1)
         || '/raw_unit_dispatch.csv' AS relative_path, count(*) AS row_count
FROM unit_dispatch_raw GROUP BY ALL
