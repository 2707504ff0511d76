FROM {{index_entries courses}}
