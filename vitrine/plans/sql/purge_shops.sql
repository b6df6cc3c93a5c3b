SELECT tenant_id, company_name, username, is_active FROM shops
WHERE tenant_id NOT IN (SELECT tenant_id FROM shop_removals)
