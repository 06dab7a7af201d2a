-- Bronze after the latest deliveries have replaced their months.
SELECT * EXCLUDE (district_fee, delivered_at) FROM current_editions
