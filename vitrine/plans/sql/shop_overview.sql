SELECT count(*) AS total_shops, count(*) FILTER (WHERE is_active) AS active_shops,
       count(*) FILTER (WHERE NOT is_active) AS inactive_shops,
       count(*) FILTER (WHERE token_expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 10 MINUTE) AS valid_tokens,
       count(*) - count(*) FILTER (WHERE token_expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 10 MINUTE) AS other_tokens
FROM shops
