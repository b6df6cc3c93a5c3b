SELECT tenant_id, company_name, username FROM shops
WHERE contains(lower(COALESCE(company_name, '')), 'moda') OR contains(lower(COALESCE(username, '')), 'moda')
