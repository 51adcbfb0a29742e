FROM {{updated_jobs}} WHERE id NOT IN (SELECT job_id FROM job_changes WHERE op = 'delete')
