SELECT f.prediction_id, f.date_key, st.store_name, p.product_name, p.category,
       f.predicted_demand, f.confidence_low, f.confidence_high, f.stock_out_risk_score,
       f.prediction_date, f.model_version
FROM fact_ml_predictions f
JOIN dim_store st ON f.store_key = st.store_key
JOIN dim_product p ON f.product_key = p.product_key
WHERE f.date_key >= DATE '2026-04-01'
