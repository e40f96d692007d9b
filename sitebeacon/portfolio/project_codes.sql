SELECT DISTINCT code FROM (SELECT unnest([child_proj_id, master_proj_id]) AS code FROM project_mapping)
WHERE code IS NOT NULL
