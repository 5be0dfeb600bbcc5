-- Valid stored versions, exact repeats once, leaked erase markers as NULL.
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
)
SELECT * FROM clean
