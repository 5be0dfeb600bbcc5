-- When each belief about an asset's start was held, from change times alone.
WITH changes AS (
  SELECT DISTINCT asset_id, data_provider, start_tms, last_chg_tms AS txn_start_tms
  FROM asset_history
  WHERE last_chg_tms IS NOT NULL AND NOT coalesce(txn_end_tms < txn_start_tms, false)
), ended AS (
  SELECT *, lead(txn_start_tms) OVER (PARTITION BY asset_id, data_provider, start_tms ORDER BY txn_start_tms)
            - INTERVAL 1 SECOND AS txn_end_tms
  FROM changes
)
SELECT *, txn_end_tms IS NULL AS is_latest_txn FROM ended
