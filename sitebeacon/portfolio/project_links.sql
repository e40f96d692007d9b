SELECT DISTINCT child_proj_id AS child, master_proj_id AS master FROM project_mapping
WHERE child_proj_id <> master_proj_id
