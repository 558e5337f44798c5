SELECT line_id, file_name,
       CASE WHEN regexp_full_match(line_text, '[\pZ\t-\r\x1c-\x1f\x{85}]*') THEN 'blank'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) != 'OBJECT' THEN 'not_object'
            WHEN has_id IS NOT TRUE THEN 'id_missing'
            ELSE 'id_not_integer' END AS reason
FROM json_lines LEFT JOIN typed_fields USING (line_id)
WHERE article_id IS NULL
