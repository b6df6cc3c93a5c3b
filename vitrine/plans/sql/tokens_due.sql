SELECT tenant_id, token_expires_at,
       CASE WHEN token_expires_at IS NULL THEN 'expired' ELSE 'expiring' END AS token_status
FROM shops WHERE token_expires_at IS NULL OR token_expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 10 MINUTE
