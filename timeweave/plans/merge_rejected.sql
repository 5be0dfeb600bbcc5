-- Deltas dated before their asset's first start, with that start.
WITH d AS (
  SELECT * FROM asset_delta
  WHERE data_provider IS NOT NULL AND start_tms IS NOT NULL AND last_chg_tms IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY asset_id, data_provider, data_provider_type, start_tms, last_chg_tms,
                 asset_country, asset_currency, asset_price, asset_maturity_tms
    ORDER BY delta_id, batch_id) = 1
), begins AS (
  SELECT d.*, coalesce(
    (SELECT min(h.start_tms) FROM asset_history h
     WHERE h.asset_id IS NOT DISTINCT FROM d.asset_id AND h.data_provider = d.data_provider
       AND h.last_chg_tms IS NOT NULL AND NOT coalesce(h.txn_end_tms < h.txn_start_tms, false)),
    first_value(start_tms) OVER (PARTITION BY asset_id, data_provider ORDER BY last_chg_tms, start_tms, delta_id)
  ) AS first_start
  FROM d
)
SELECT delta_id, batch_id, asset_id, data_provider, data_provider_type, start_tms, last_chg_tms,
       asset_country, asset_currency, asset_price, asset_maturity_tms, first_start
FROM begins WHERE start_tms < first_start
