SELECT line_no, line FROM oui_registry WHERE strpos(line, '(base 16)') > 0
