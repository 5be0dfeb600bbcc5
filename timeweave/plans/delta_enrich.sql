-- Valid deltas filled from the live version at the same start, with its valid end.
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
       coalesce(d.data_provider_type, l.data_provider_type) AS data_provider_type,
       coalesce(d.asset_country, l.asset_country) AS asset_country,
       coalesce(d.asset_currency, l.asset_currency) AS asset_currency,
       coalesce(d.asset_price, l.asset_price) AS asset_price,
       coalesce(d.asset_maturity_tms, l.asset_maturity_tms) AS asset_maturity_tms,
       l.end_tms
FROM asset_delta d
LEFT JOIN live l ON l.asset_id = d.asset_id AND l.data_provider = d.data_provider AND l.start_tms = d.start_tms
WHERE d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL
