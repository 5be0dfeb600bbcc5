-- Redelivered delta copies counted once.
SELECT min(delta_id) AS delta_id, min(batch_id) AS batch_id, count(*) AS copies
FROM asset_delta
GROUP BY asset_id, data_provider, data_provider_type, start_tms, last_chg_tms, asset_country, asset_currency, asset_price, asset_maturity_tms
