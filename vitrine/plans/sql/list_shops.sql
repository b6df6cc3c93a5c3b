SELECT tenant_id, company_name, username, is_active, login_count FROM shops ORDER BY company_name, tenant_id
