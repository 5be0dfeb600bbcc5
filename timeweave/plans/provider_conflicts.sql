-- Longest intervals per asset in which providers state different values for the same attributes.
WITH live AS (
  SELECT * FROM asset_history
  WHERE last_chg_tms IS NOT NULL AND NOT coalesce(txn_end_tms < txn_start_tms, false)
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, start_tms
                             ORDER BY last_chg_tms DESC, txn_start_tms DESC) = 1
), held AS (
  SELECT asset_id, data_provider, start_tms,
         lead(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) AS until,
         nullif(asset_country, '$$DELETED$$') AS country,
         nullif(asset_currency, '$$DELETED$$') AS currency,
         nullif(asset_price, CAST(1234567890.1235 AS DECIMAL(18, 4))) AS price,
         nullif(asset_maturity_tms, TIMESTAMP '1700-01-01') AS maturity
  FROM live
), compared AS (
  SELECT p.asset_id, p.t,
         list_filter([
           CASE WHEN count(DISTINCT country) > 1 THEN 'asset_country' END,
           CASE WHEN count(DISTINCT currency) > 1 THEN 'asset_currency' END,
           CASE WHEN count(DISTINCT price) > 1 THEN 'asset_price' END,
           CASE WHEN count(DISTINCT maturity) > 1 THEN 'asset_maturity_tms' END], lambda x: x IS NOT NULL) AS conflicts
  FROM (SELECT DISTINCT asset_id, start_tms AS t FROM held) p
  JOIN held h ON h.asset_id = p.asset_id AND h.start_tms <= p.t AND (h.until IS NULL OR p.t < h.until)
  GROUP BY ALL
), runs AS (
  SELECT * FROM compared
  QUALIFY conflicts IS DISTINCT FROM lag(conflicts) OVER (PARTITION BY asset_id ORDER BY t)
), closed AS (
  SELECT asset_id, t AS start_tms,
         lead(t) OVER (PARTITION BY asset_id ORDER BY t) - INTERVAL 1 MICROSECOND AS end_tms, conflicts
  FROM runs
)
SELECT * FROM closed WHERE len(conflicts) > 0
