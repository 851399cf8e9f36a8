SELECT DISTINCT order_id FROM shipments WHERE status = 'RTO' AND order_id IS NOT NULL
