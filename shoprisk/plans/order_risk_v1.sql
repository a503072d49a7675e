SELECT order_id, risk_score_v1, risk_rank, risk_band_v1 FROM fact_out
