-- Replay of each key's first stored state plus all deltas over every known start.
WITH clean AS (
  SELECT DISTINCT asset_id, data_provider, data_provider_type, start_tms, end_tms, last_chg_tms, is_current,
         asset_country, asset_currency, asset_price, asset_maturity_tms, txn_start_tms, txn_end_tms, is_latest_txn
  FROM asset_history
  WHERE last_chg_tms IS NOT NULL AND NOT coalesce(txn_end_tms < txn_start_tms, false)
), d AS (
  SELECT * FROM asset_delta
  WHERE data_provider IS NOT NULL AND start_tms IS NOT NULL AND last_chg_tms IS NOT NULL
  QUALIFY delta_id = min(delta_id) OVER (PARTITION BY asset_id, data_provider, data_provider_type, start_tms, last_chg_tms, asset_country, asset_currency, asset_price, asset_maturity_tms)
), first_state AS (
  SELECT asset_id, data_provider, start_tms, last_chg_tms, data_provider_type, asset_country, asset_currency, asset_price, asset_maturity_tms, CAST(NULL AS BIGINT) AS delta_id
  FROM clean
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms, last_chg_tms, txn_start_tms) = 1
), kernel AS (
  SELECT * FROM first_state
  UNION ALL
  SELECT asset_id, data_provider, start_tms, last_chg_tms, data_provider_type, asset_country, asset_currency, asset_price, asset_maturity_tms, delta_id FROM d
), spine AS (
  SELECT asset_id, data_provider, start_tms FROM clean
  UNION
  SELECT asset_id, data_provider, start_tms FROM d
), laid AS (
  SELECT * FROM kernel
  UNION ALL
  SELECT s.asset_id, s.data_provider, s.start_tms, CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT)
  FROM spine s
  WHERE NOT EXISTS (SELECT 1 FROM kernel k WHERE k.asset_id = s.asset_id AND k.data_provider = s.data_provider
                                            AND k.start_tms = s.start_tms)
), stack AS (
  SELECT asset_id, data_provider, start_tms,
         coalesce(last_chg_tms, last_value(last_chg_tms IGNORE NULLS) OVER (
           PARTITION BY asset_id, data_provider ORDER BY start_tms, last_chg_tms ASC NULLS FIRST, delta_id ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS last_chg_tms,
         data_provider_type, asset_country, asset_currency, asset_price, asset_maturity_tms, delta_id
  FROM laid
), filled AS (
  SELECT asset_id, data_provider, start_tms, last_chg_tms, delta_id,
         last_value(data_provider_type IGNORE NULLS) OVER w AS data_provider_type,
         last_value(asset_country IGNORE NULLS) OVER w AS asset_country,
         last_value(asset_currency IGNORE NULLS) OVER w AS asset_currency,
         last_value(asset_price IGNORE NULLS) OVER w AS asset_price,
         last_value(asset_maturity_tms IGNORE NULLS) OVER w AS asset_maturity_tms
  FROM stack
  WINDOW w AS (PARTITION BY asset_id, data_provider
               ORDER BY start_tms, last_chg_tms ASC NULLS FIRST, delta_id ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *, row_number() OVER v AS rn,
         lag(data_provider_type) OVER v AS p_data_provider_type,
         lag(asset_country) OVER v AS p_asset_country,
         lag(asset_currency) OVER v AS p_asset_currency,
         lag(asset_price) OVER v AS p_asset_price,
         lag(asset_maturity_tms) OVER v AS p_asset_maturity_tms
  FROM filled
  WINDOW v AS (PARTITION BY asset_id, data_provider, start_tms ORDER BY last_chg_tms ASC NULLS FIRST, delta_id ASC NULLS FIRST)
), kept AS (
  SELECT * FROM marked WHERE rn = 1 OR data_provider_type IS DISTINCT FROM p_data_provider_type OR asset_country IS DISTINCT FROM p_asset_country OR asset_currency IS DISTINCT FROM p_asset_currency OR asset_price IS DISTINCT FROM p_asset_price OR asset_maturity_tms IS DISTINCT FROM p_asset_maturity_tms
), nexts AS (
  SELECT asset_id, data_provider, start_tms,
         lead(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) AS next_start
  FROM (SELECT DISTINCT asset_id, data_provider, start_tms FROM kept)
), axes AS (
  SELECT k.*, n.next_start - INTERVAL 1 SECOND AS end_tms,
         lead(k.last_chg_tms) OVER (PARTITION BY k.asset_id, k.data_provider, k.start_tms
                                    ORDER BY k.last_chg_tms ASC NULLS FIRST, k.delta_id ASC NULLS FIRST)
           - INTERVAL 1 SECOND AS txn_end_tms
  FROM kept k JOIN nexts n USING (asset_id, data_provider, start_tms)
)
SELECT asset_id, data_provider, nullif(data_provider_type, '$$DELETED$$') AS data_provider_type, start_tms, end_tms,
       last_chg_tms, end_tms IS NULL AS is_current, nullif(asset_country, '$$DELETED$$') AS asset_country,
       nullif(asset_currency, '$$DELETED$$') AS asset_currency, nullif(asset_price, 1234567890.1235) AS asset_price,
       nullif(asset_maturity_tms, TIMESTAMP '1700-01-01 00:00:00') AS asset_maturity_tms,
       last_chg_tms AS txn_start_tms, txn_end_tms, txn_end_tms IS NULL AS is_latest_txn
FROM axes
