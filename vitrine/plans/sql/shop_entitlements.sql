SELECT tenant_id, 'commander' AS module FROM shops WHERE is_active AND access_commander
UNION ALL SELECT tenant_id, 'inventory' FROM shops WHERE is_active AND access_inventory
UNION ALL SELECT tenant_id, 'performance' FROM shops WHERE is_active AND access_performance
