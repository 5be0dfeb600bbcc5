-- Both time axes and flags recomputed from starts and change times (one-second tick).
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
  SELECT asset_id, data_provider, start_tms,
         lead(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) AS next_start
  FROM (SELECT DISTINCT asset_id, data_provider, start_tms FROM clean)
), axes AS (
  SELECT c.*, s.next_start - INTERVAL 1 SECOND AS new_end,
         lead(c.last_chg_tms) OVER (PARTITION BY c.asset_id, c.data_provider, c.start_tms
                                    ORDER BY c.last_chg_tms, c.txn_start_tms) - INTERVAL 1 SECOND AS new_txn_end
  FROM clean c JOIN starts s USING (asset_id, data_provider, start_tms)
)
SELECT asset_id, data_provider, data_provider_type, start_tms, new_end AS end_tms, last_chg_tms,
       new_end IS NULL AS is_current, asset_country, asset_currency, asset_price, asset_maturity_tms,
       last_chg_tms AS txn_start_tms, new_txn_end AS txn_end_tms, new_txn_end IS NULL AS is_latest_txn
FROM axes
