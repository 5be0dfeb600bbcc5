-- Later starts a correction's changed columns flow into together; a NULL on either side never stops them.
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
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, data_provider ORDER BY start_tms) AS p FROM live
), corr AS (
  SELECT d.delta_id, d.asset_id, d.data_provider, l.p AS p, l.data_provider_type AS o_data_provider_type, l.asset_country AS o_asset_country, l.asset_currency AS o_asset_currency, l.asset_price AS o_asset_price, l.asset_maturity_tms AS o_asset_maturity_tms,
         (d.data_provider_type IS NOT NULL AND nullif(d.data_provider_type, '$$DELETED$$') IS DISTINCT FROM l.data_provider_type) AS ch_data_provider_type,
         (d.asset_country IS NOT NULL AND nullif(d.asset_country, '$$DELETED$$') IS DISTINCT FROM l.asset_country) AS ch_asset_country,
         (d.asset_currency IS NOT NULL AND nullif(d.asset_currency, '$$DELETED$$') IS DISTINCT FROM l.asset_currency) AS ch_asset_currency,
         (d.asset_price IS NOT NULL AND nullif(d.asset_price, 1234567890.1235) IS DISTINCT FROM l.asset_price) AS ch_asset_price,
         (d.asset_maturity_tms IS NOT NULL AND nullif(d.asset_maturity_tms, TIMESTAMP '1700-01-01 00:00:00') IS DISTINCT FROM l.asset_maturity_tms) AS ch_asset_maturity_tms
  FROM asset_delta d JOIN pos l ON l.asset_id = d.asset_id AND l.data_provider = d.data_provider AND l.start_tms = d.start_tms
  WHERE d.data_provider IS NOT NULL AND d.start_tms IS NOT NULL AND d.last_chg_tms IS NOT NULL
)
SELECT k.delta_id, f.start_tms
FROM corr k JOIN pos f ON f.asset_id = k.asset_id AND f.data_provider = k.data_provider AND f.p > k.p
WHERE (k.ch_data_provider_type OR k.ch_asset_country OR k.ch_asset_currency OR k.ch_asset_price OR k.ch_asset_maturity_tms) AND NOT EXISTS (
  SELECT 1 FROM pos g WHERE g.asset_id = k.asset_id AND g.data_provider = k.data_provider
    AND g.p > k.p AND g.p <= f.p AND ((k.ch_data_provider_type AND k.o_data_provider_type IS NOT NULL AND g.data_provider_type IS NOT NULL AND g.data_provider_type <> k.o_data_provider_type) OR (k.ch_asset_country AND k.o_asset_country IS NOT NULL AND g.asset_country IS NOT NULL AND g.asset_country <> k.o_asset_country) OR (k.ch_asset_currency AND k.o_asset_currency IS NOT NULL AND g.asset_currency IS NOT NULL AND g.asset_currency <> k.o_asset_currency) OR (k.ch_asset_price AND k.o_asset_price IS NOT NULL AND g.asset_price IS NOT NULL AND g.asset_price <> k.o_asset_price) OR (k.ch_asset_maturity_tms AND k.o_asset_maturity_tms IS NOT NULL AND g.asset_maturity_tms IS NOT NULL AND g.asset_maturity_tms <> k.o_asset_maturity_tms)))
