SELECT tenant_id, company_name AS loja, username AS login,
       CASE WHEN token_expires_at IS NULL THEN '🔴'
            WHEN token_expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 10 MINUTE THEN '🟡' ELSE '🟢' END AS token,
       COALESCE(NULLIF(concat_ws(' ', CASE WHEN access_commander THEN '🏠' END, CASE WHEN access_inventory THEN '📦' END,
                                  CASE WHEN access_performance THEN '💰' END), ''), '-') AS modulos_ativos,
       login_count AS logins, CASE WHEN is_active THEN 'Sim' ELSE 'Não' END AS ativo
FROM shops
