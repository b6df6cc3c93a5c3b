SELECT tenant_id, company_name, username FROM shops s
WHERE EXISTS (SELECT 1 FROM shop_signups g WHERE g.username = s.username)
