list_transform(
    regexp_extract_all(',' || $1, ',((?:[^",]|"[^"]*(?:"|$))*)', 1),
    lambda field: replace(regexp_replace(field, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"')
)
