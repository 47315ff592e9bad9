-- Every text cell of the seven dated tables as a row of its own.
SELECT 'raw_customers' AS table_name, * FROM raw_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_orders', * FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_items', * FROM raw_order_items
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_payments', * FROM raw_order_payments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_reviews', * FROM raw_order_reviews
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_sellers', * FROM raw_sellers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
