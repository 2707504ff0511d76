FROM {{flat_courses}}
