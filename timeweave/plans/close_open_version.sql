-- Open live versions closed by the earliest later-starting valid delta of the key.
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
), pairs AS (
  SELECT o.asset_id, o.data_provider, o.start_tms, d.delta_id, d.start_tms AS d_start
  FROM live o JOIN asset_delta d
    ON d.asset_id = o.asset_id AND d.data_provider = o.data_provider AND d.start_tms > o.start_tms
  WHERE o.end_tms IS NULL AND d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL
)
SELECT asset_id, data_provider, start_tms, delta_id, d_start - INTERVAL 1 SECOND AS new_end
FROM pairs
QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, start_tms ORDER BY d_start, delta_id) = 1
