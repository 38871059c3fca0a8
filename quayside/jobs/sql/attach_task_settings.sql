SELECT task_id, debugmode IS NOT NULL AS has_source,
       concat_ws(';' || chr(10) || chr(10),
                 'task_id=' || task_id,
                 format('debugmode="{}"', debugmode),
                 format('source_encoding="{}"', source_encoding),
                 format('csv_delimiter="{}"', replace(csv_delimiter, '"', '\"')),
                 format('has_headers={}', has_headers),
                 format('download_link="{}"', download_link),
                 format('pre_import_steps="{}"', replace(pre_import_steps, '"', '\"'))) AS settings
FROM task_board LEFT JOIN import_source USING (import_name)
