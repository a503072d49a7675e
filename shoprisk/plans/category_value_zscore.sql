SELECT order_id, top_category, order_value_zscore_by_category FROM measured
