SELECT order_id, risk_score_v1 AS risk_score, risk_band_v1 AS risk_band, top_3_risk_reasons,
       recommended_action, evidence_fields
FROM fact_out
ORDER BY risk_score DESC, order_id
