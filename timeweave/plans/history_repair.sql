-- Right values for the stored versions that contradict the sequence of their start.
WITH versions AS (
  SELECT DISTINCT asset_id, data_provider, data_provider_type, start_tms, end_tms, last_chg_tms, is_current,
         asset_country, asset_currency, asset_price, asset_maturity_tms, txn_start_tms, txn_end_tms, is_latest_txn
  FROM asset_history
), placed AS (
  SELECT *, lead(txn_start_tms) OVER (PARTITION BY asset_id, data_provider, start_tms ORDER BY txn_start_tms) AS next_tms
  FROM versions
), judged AS (
  SELECT *, CASE WHEN next_tms IS NULL THEN NULL
                 WHEN txn_end_tms > greatest(next_tms - INTERVAL 1 SECOND, txn_start_tms) AND txn_end_tms < next_tms
                   THEN txn_end_tms
                 ELSE greatest(next_tms - INTERVAL 1 SECOND, txn_start_tms) END AS right_end
  FROM placed
), named AS (
  SELECT asset_id, data_provider, start_tms, txn_start_tms,
         txn_start_tms AS last_chg_tms, right_end AS txn_end_tms, next_tms IS NULL AS is_latest_txn,
         end_tms IS NULL AS is_current,
         list_filter([
           CASE WHEN last_chg_tms IS DISTINCT FROM txn_start_tms THEN 'last_chg_tms' END,
           CASE WHEN txn_end_tms IS DISTINCT FROM right_end THEN 'txn_end_tms' END,
           CASE WHEN is_latest_txn IS DISTINCT FROM (next_tms IS NULL) THEN 'is_latest_txn' END,
           CASE WHEN is_current IS DISTINCT FROM (end_tms IS NULL) THEN 'is_current' END], lambda x: x IS NOT NULL) AS faults
  FROM judged
)
SELECT * FROM named WHERE len(faults) > 0
