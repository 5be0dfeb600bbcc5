-- Nearest stored start before and after each valid delta.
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
), starts AS (
  SELECT DISTINCT asset_id, data_provider, start_tms FROM clean
)
SELECT d.delta_id,
       (SELECT max(s.start_tms) FROM starts s WHERE s.asset_id = d.asset_id AND s.data_provider = d.data_provider
                                                AND s.start_tms < d.start_tms) AS prev_start,
       (SELECT min(s.start_tms) FROM starts s WHERE s.asset_id = d.asset_id AND s.data_provider = d.data_provider
                                                AND s.start_tms > d.start_tms) AS next_start
FROM asset_delta d
WHERE d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL
