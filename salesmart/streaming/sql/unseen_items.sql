SELECT * EXCLUDE (export_date) FROM clean_order_items
