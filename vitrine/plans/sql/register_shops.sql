WITH checked AS (
    SELECT g.tenant_id, g.username,
           CASE WHEN g.company_name IS NULL OR regexp_full_match(g.company_name, '\s*') THEN 'blank_company_name'
                WHEN g.username IS NULL OR regexp_full_match(g.username, '\s*') THEN 'blank_username'
                WHEN EXISTS (SELECT 1 FROM shops x WHERE x.username = g.username) THEN 'username_taken'
                WHEN EXISTS (SELECT 1 FROM shops x WHERE x.tenant_id = g.tenant_id) THEN 'id_taken' END AS early
    FROM shop_signups g
), ranked AS (
    SELECT *, min(tenant_id) FILTER (WHERE early IS NULL) OVER (PARTITION BY username) AS winner FROM checked
)
SELECT tenant_id, username,
       COALESCE(early, CASE WHEN tenant_id <> winner THEN 'duplicate_in_batch' END) IS NULL AS accepted,
       COALESCE(early, CASE WHEN tenant_id <> winner THEN 'duplicate_in_batch' END) AS reason
FROM ranked
