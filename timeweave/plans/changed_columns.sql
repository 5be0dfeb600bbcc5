-- Attributes each correction supplies that differ from the live stored version.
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
), live AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, start_tms
                             ORDER BY last_chg_tms DESC, txn_start_tms DESC) = 1
)
SELECT d.delta_id,
       list_filter([CASE WHEN d.data_provider_type IS NOT NULL AND nullif(d.data_provider_type, '$$DELETED$$') IS DISTINCT FROM l.data_provider_type THEN 'data_provider_type' END, CASE WHEN d.asset_country IS NOT NULL AND nullif(d.asset_country, '$$DELETED$$') IS DISTINCT FROM l.asset_country THEN 'asset_country' END, CASE WHEN d.asset_currency IS NOT NULL AND nullif(d.asset_currency, '$$DELETED$$') IS DISTINCT FROM l.asset_currency THEN 'asset_currency' END, CASE WHEN d.asset_price IS NOT NULL AND nullif(d.asset_price, 1234567890.1235) IS DISTINCT FROM l.asset_price THEN 'asset_price' END, CASE WHEN d.asset_maturity_tms IS NOT NULL AND nullif(d.asset_maturity_tms, TIMESTAMP '1700-01-01 00:00:00') IS DISTINCT FROM l.asset_maturity_tms THEN 'asset_maturity_tms' END], lambda x: x IS NOT NULL) AS changed
FROM asset_delta d JOIN live l ON l.asset_id = d.asset_id AND l.data_provider = d.data_provider AND l.start_tms = d.start_tms
WHERE d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL
