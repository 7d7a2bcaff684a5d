-- uses: item_model_metrics
SELECT model, count(*) AS items, avg(abs(bias)) AS mae, sqrt(avg(bias * bias)) AS rmse,
       avg(abs(bias) / nullif(actual_total, 0)) AS mape,
       1 - sum(bias * bias) / nullif(regr_sxx(actual_total, actual_total), 0) AS r2
FROM item_model_metrics
GROUP BY model
