, exposure AS (SELECT coalesce(sum(net_amount) FILTER (WHERE risk_band = 'High'), 0) AS e FROM fact_out)
SELECT s.scenario, s.rate AS prevention_rate,
       CAST(round_even(e * CAST(s.rate_text AS DECIMAL(4, 2)), 2) AS DECIMAL(28, 2)) AS loss_prevented
FROM (VALUES ('worst', 0.20::DOUBLE, '0.20'), ('base', 0.40::DOUBLE, '0.40'), ('best', 0.60::DOUBLE, '0.60'))
     AS s(scenario, rate, rate_text), exposure
