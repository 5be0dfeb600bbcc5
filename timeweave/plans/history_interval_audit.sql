-- Gaps and overlaps between consecutive live versions of each key.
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
), audited AS (
  SELECT asset_id, data_provider, start_tms, end_tms,
         lead(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) AS next_start
  FROM live
)
SELECT *, CASE WHEN next_start IS NULL THEN 'closed_last'
               WHEN end_tms IS NULL OR end_tms >= next_start THEN 'overlap'
               ELSE 'gap' END AS issue
FROM audited
WHERE (next_start IS NULL AND end_tms IS NOT NULL)
   OR (next_start IS NOT NULL AND (end_tms IS NULL OR end_tms >= next_start
                                   OR end_tms + INTERVAL 1 SECOND < next_start))
