-- Values valid at each month's opening midnight as recorded then, against those recorded now.
WITH clean AS (
  SELECT DISTINCT asset_id, data_provider, start_tms, end_tms, txn_start_tms, txn_end_tms,
         struct_pack(p := nullif(data_provider_type, '$$DELETED$$'), c := nullif(asset_country, '$$DELETED$$'),
                     y := nullif(asset_currency, '$$DELETED$$'), v := nullif(asset_price, 1234567890.1235),
                     m := nullif(asset_maturity_tms, TIMESTAMP '1700-01-01')) AS a
  FROM asset_history
  WHERE last_chg_tms IS NOT NULL AND NOT coalesce(txn_end_tms < txn_start_tms, false)
), closes AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(start_tms)) FROM clean)::TIMESTAMP,
    (SELECT greatest(max(txn_start_tms), max(txn_end_tms)) FROM clean) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH)) AS close_tms
), valid AS (
  SELECT * FROM clean JOIN closes ON start_tms <= close_tms AND (end_tms IS NULL OR end_tms >= close_tms)
), recorded_then AS (
  SELECT * FROM valid WHERE txn_start_tms <= close_tms AND (txn_end_tms IS NULL OR txn_end_tms >= close_tms)
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, close_tms
                             ORDER BY start_tms DESC, txn_start_tms DESC) = 1
), recorded_now AS (
  SELECT * FROM valid WHERE txn_end_tms IS NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_provider, close_tms
                             ORDER BY start_tms DESC, txn_start_tms DESC) = 1
)
SELECT coalesce(t.asset_id, n.asset_id) AS asset_id, coalesce(t.data_provider, n.data_provider) AS data_provider,
       coalesce(t.close_tms, n.close_tms) AS close_tms,
       CASE WHEN t.close_tms IS NULL THEN 'missing' WHEN n.close_tms IS NULL THEN 'withdrawn' ELSE 'restated' END AS issue,
       t.a.p AS then_provider_type, t.a.c AS then_country, t.a.y AS then_currency, t.a.v AS then_price,
       t.a.m AS then_maturity_tms, n.a.p AS now_provider_type, n.a.c AS now_country, n.a.y AS now_currency,
       n.a.v AS now_price, n.a.m AS now_maturity_tms
FROM recorded_then t FULL JOIN recorded_now n
  ON t.asset_id = n.asset_id AND t.data_provider = n.data_provider AND t.close_tms = n.close_tms
WHERE t.close_tms IS NULL OR n.close_tms IS NULL OR t.a IS DISTINCT FROM n.a
