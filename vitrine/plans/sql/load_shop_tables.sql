SELECT tenant_id, company_name, username, token_expires_at, is_active, access_commander, access_inventory,
       access_performance, last_login, login_count FROM shops
