-- Valid-time merge: full-row deltas replace or add the version at their start; ends rebuilt.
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
), d AS (
  SELECT * FROM asset_delta
  WHERE data_provider IS NOT NULL AND start_tms IS NOT NULL AND last_chg_tms IS NOT NULL
  QUALIFY delta_id = min(delta_id) OVER (PARTITION BY asset_id, data_provider, data_provider_type, start_tms, last_chg_tms, asset_country, asset_currency, asset_price, asset_maturity_tms)
), u AS (
  SELECT asset_id, data_provider, start_tms, last_chg_tms, data_provider_type, asset_country, asset_currency, asset_price, asset_maturity_tms, 0 AS origin, CAST(NULL AS BIGINT) AS delta_id FROM live
  UNION ALL
  SELECT asset_id, data_provider, start_tms, last_chg_tms, data_provider_type, asset_country, asset_currency, asset_price, asset_maturity_tms, 1 AS origin, delta_id FROM d
), w AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, start_tms
                             ORDER BY origin DESC, last_chg_tms DESC NULLS LAST, delta_id DESC NULLS LAST) = 1
), e AS (
  SELECT *, lead(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) - INTERVAL 1 SECOND AS end_tms FROM w
)
SELECT asset_id, data_provider, nullif(data_provider_type, '$$DELETED$$') AS data_provider_type, start_tms, end_tms, last_chg_tms,
       end_tms IS NULL AS is_current, nullif(asset_country, '$$DELETED$$') AS asset_country,
       nullif(asset_currency, '$$DELETED$$') AS asset_currency, nullif(asset_price, 1234567890.1235) AS asset_price,
       nullif(asset_maturity_tms, TIMESTAMP '1700-01-01 00:00:00') AS asset_maturity_tms
FROM e
