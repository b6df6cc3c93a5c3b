SELECT log_id, tenant_id, action, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY ts DESC, log_id DESC) AS rn FROM usage_log)
WHERE rn <= 200
