SELECT DISTINCT * FROM {{loaded_skills}}
