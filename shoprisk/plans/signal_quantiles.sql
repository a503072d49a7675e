SELECT (SELECT qty_p95 FROM qty_cut) AS qty_p95, score_p70, score_p90 FROM score_cuts
