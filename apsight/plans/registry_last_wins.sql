SELECT oui, arg_max(vendor, line_no) AS vendor, max(line_no) AS line_no
FROM (
    SELECT line_no,
           trim(substr(line, 1, strpos(line, '(base 16)') - 1), ' ' || chr(9) || chr(13) || chr(10)) AS oui,
           trim(substr(line, strpos(line, '(base 16)') + 9), ' ' || chr(9) || chr(13) || chr(10)) AS vendor
    FROM oui_registry
    WHERE strpos(line, '(base 16)') > 0
)
GROUP BY oui
