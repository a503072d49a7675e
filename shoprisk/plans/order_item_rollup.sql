SELECT order_id, item_count, total_qty, top_category FROM item_rollup
