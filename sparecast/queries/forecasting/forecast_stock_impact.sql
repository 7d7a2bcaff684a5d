-- uses: holdout_forecasts, forecast_eligibility
-- The demand lost so far is the deepest that purchases have ever fallen behind demand.
WITH balances AS (
    SELECT item_id, model, month, actual,
           sum(forecast - actual::DECIMAL(18, 4)) OVER (PARTITION BY item_id, model ORDER BY month) AS balance
    FROM holdout_forecasts JOIN forecast_eligibility USING (item_id)
    WHERE eligible
), losses AS (
    SELECT *, greatest(max(-balance) OVER earlier, 0) AS lost_before
    FROM balances
    WINDOW earlier AS (PARTITION BY item_id, model ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), replayed AS (
    SELECT item_id, model, count(*) FILTER (balance + lost_before < 0)::INT AS stockout_months,
           greatest(max(-balance), 0) AS lost, arg_max(balance, month) AS final_balance, sum(actual) AS demand
    FROM losses
    GROUP BY ALL
)
SELECT item_id, model, stockout_months, lost::DOUBLE AS lost_units, 1 - lost / nullif(demand, 0) AS fill_rate,
       (final_balance + lost)::DOUBLE AS excess_units, lost_units * 1.35 * coalesce(last_purchase_price, 0) AS lost_value,
       excess_units * coalesce(last_purchase_price, 0) AS excess_value
FROM replayed JOIN articles USING (item_id)
