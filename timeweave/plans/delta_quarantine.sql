-- Reason each delta cannot be applied, NULL when it can.
WITH raw AS (
  SELECT DISTINCT asset_id, data_provider, data_provider_type, start_tms, end_tms, last_chg_tms, is_current,
         asset_country, asset_currency, asset_price, asset_maturity_tms, txn_start_tms, txn_end_tms, is_latest_txn
  FROM asset_history
  WHERE last_chg_tms IS NOT NULL AND NOT coalesce(txn_end_tms < txn_start_tms, false)
), clean AS (
  SELECT asset_id, data_provider, nullif(data_provider_type, '$$DELETED$$') AS data_provider_type,
         start_tms, end_tms, last_chg_tms, is_current,
         nullif(asset_country, '$$DELETED$$') AS asset_country, nullif(asset_currency, '$$DELETED$$') AS asset_currency,
         nullif(asset_price, 1234567890.1235) AS asset_price, asset_maturity_tms,
         txn_start_tms, txn_end_tms, is_latest_txn
  FROM raw
), bounds AS (
  SELECT asset_id, data_provider, min(start_tms) AS first_start, max(start_tms) AS last_start
  FROM clean GROUP BY asset_id, data_provider
), d AS (
  SELECT *, min(delta_id) OVER (PARTITION BY asset_id, data_provider, data_provider_type, start_tms, last_chg_tms, asset_country, asset_currency, asset_price, asset_maturity_tms) AS first_id FROM asset_delta
)
SELECT d.delta_id,
       CASE WHEN NOT (d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL) THEN 'missing_field'
            WHEN d.delta_id > d.first_id THEN 'copy'
            WHEN b.first_start IS NOT NULL AND d.start_tms < b.first_start THEN 'prehistory' END AS reason
FROM d LEFT JOIN bounds b ON b.asset_id = d.asset_id AND b.data_provider = d.data_provider
