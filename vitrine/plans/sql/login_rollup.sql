SELECT s.tenant_id, s.is_active,
       CASE WHEN s.is_active AND a.n IS NOT NULL AND (s.last_login IS NULL OR a.last > s.last_login) THEN a.last
            ELSE s.last_login END AS last_login,
       CASE WHEN s.is_active AND a.n IS NOT NULL THEN s.login_count + a.n ELSE s.login_count END AS login_count
FROM shops s LEFT JOIN (
    SELECT tenant_id, count(*) AS n, max(ts) AS last
    FROM (SELECT DISTINCT tenant_id, ts FROM login_attempts WHERE success) GROUP BY tenant_id) a USING (tenant_id)
