SELECT order_id, risk_score, risk_band, top_3_drivers FROM fact_out
