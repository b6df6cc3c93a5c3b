SELECT s.tenant_id, s.company_name, s.username, s.token_expires_at,
       COALESCE(c.is_active, s.is_active) AS is_active,
       COALESCE(c.access_commander, s.access_commander) AS access_commander,
       COALESCE(c.access_inventory, s.access_inventory) AS access_inventory,
       COALESCE(c.access_performance, s.access_performance) AS access_performance,
       s.last_login, s.login_count
FROM shops s LEFT JOIN (
    SELECT tenant_id,
           arg_max(is_active, change_id) FILTER (WHERE is_active IS NOT NULL) AS is_active,
           arg_max(access_commander, change_id) FILTER (WHERE access_commander IS NOT NULL) AS access_commander,
           arg_max(access_inventory, change_id) FILTER (WHERE access_inventory IS NOT NULL) AS access_inventory,
           arg_max(access_performance, change_id) FILTER (WHERE access_performance IS NOT NULL) AS access_performance
    FROM shop_changes GROUP BY tenant_id) c USING (tenant_id)
