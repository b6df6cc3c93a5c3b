SELECT s.tenant_id, COALESCE(g.expiry, s.token_expires_at) AS token_expires_at
FROM shops s LEFT JOIN (
    SELECT tenant_id, expiry FROM (
        SELECT tenant_id, granted_at + to_seconds(COALESCE(expires_in, 3600)) AS expiry,
               row_number() OVER (PARTITION BY tenant_id ORDER BY granted_at DESC,
                                  granted_at + to_seconds(COALESCE(expires_in, 3600)) DESC) AS rn
        FROM token_grants) WHERE rn = 1) g USING (tenant_id)
