-- Typed history rows from tab-separated export lines; bad lines are left out.
WITH once AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM history_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line) = 1
), hdr AS (
  SELECT file_name, list_transform(string_split(t, chr(9)), lambda x: upper(trim(x))) AS h FROM once WHERE line_no = 1
), shaped AS (
  SELECT o.file_name, o.line_no, string_split(o.t, chr(9)) AS c, hdr.h,
         hdr.h IS NOT NULL AND len(hdr.h) = 14 AND len(string_split(o.t, chr(9))) = 14 AS ok
  FROM once o LEFT JOIN hdr ON hdr.file_name = o.file_name
  WHERE o.line_no > 1 AND o.t <> ''
), cells AS (
  SELECT file_name, line_no, ok,
         CASE WHEN ok THEN c[list_position(h, 'ASSET_ID')] END AS r_asset_id,
         CASE WHEN ok THEN c[list_position(h, 'DATA_PROVIDER')] END AS r_data_provider,
         CASE WHEN ok THEN c[list_position(h, 'DATA_PROVIDER_TYPE')] END AS r_data_provider_type,
         CASE WHEN ok THEN c[list_position(h, 'START_TMS')] END AS r_start_tms,
         CASE WHEN ok THEN c[list_position(h, 'END_TMS')] END AS r_end_tms,
         CASE WHEN ok THEN c[list_position(h, 'LAST_CHG_TMS')] END AS r_last_chg_tms,
         CASE WHEN ok THEN c[list_position(h, 'IS_CURRENT')] END AS r_is_current,
         CASE WHEN ok THEN c[list_position(h, 'ASSET_COUNTRY')] END AS r_asset_country,
         CASE WHEN ok THEN c[list_position(h, 'ASSET_CURRENCY')] END AS r_asset_currency,
         CASE WHEN ok THEN c[list_position(h, 'ASSET_PRICE')] END AS r_asset_price,
         CASE WHEN ok THEN c[list_position(h, 'ASSET_MATURITY_TMS')] END AS r_asset_maturity_tms,
         CASE WHEN ok THEN c[list_position(h, 'TXN_START_TMS')] END AS r_txn_start_tms,
         CASE WHEN ok THEN c[list_position(h, 'TXN_END_TMS')] END AS r_txn_end_tms,
         CASE WHEN ok THEN c[list_position(h, 'IS_LATEST_TXN')] END AS r_is_latest_txn
  FROM shaped
), typed AS (
  SELECT CASE WHEN NOT (r_asset_id IS NULL OR r_asset_id IN ('NaT', 'NaN', '')) THEN TRY_CAST(r_asset_id AS BIGINT) END AS asset_id, CASE WHEN NOT (r_data_provider IS NULL OR r_data_provider IN ('NaT', 'NaN', '')) THEN r_data_provider END AS data_provider, CASE WHEN NOT (r_data_provider_type IS NULL OR r_data_provider_type IN ('NaT', 'NaN', '')) THEN r_data_provider_type END AS data_provider_type, CASE WHEN NOT (r_start_tms IS NULL OR r_start_tms IN ('NaT', 'NaN', '')) AND NOT r_start_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_start_tms AS TIMESTAMP) END END AS start_tms, CASE WHEN NOT (r_end_tms IS NULL OR r_end_tms IN ('NaT', 'NaN', '')) AND NOT r_end_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_end_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_end_tms AS TIMESTAMP) END END AS end_tms, CASE WHEN NOT (r_last_chg_tms IS NULL OR r_last_chg_tms IN ('NaT', 'NaN', '')) AND NOT r_last_chg_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_last_chg_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_last_chg_tms AS TIMESTAMP) END END AS last_chg_tms, CASE WHEN NOT (r_is_current IS NULL OR r_is_current IN ('NaT', 'NaN', '')) THEN CASE WHEN r_is_current = 'True' THEN true WHEN r_is_current = 'False' THEN false END END AS is_current, CASE WHEN NOT (r_asset_country IS NULL OR r_asset_country IN ('NaT', 'NaN', '')) THEN r_asset_country END AS asset_country, CASE WHEN NOT (r_asset_currency IS NULL OR r_asset_currency IN ('NaT', 'NaN', '')) THEN r_asset_currency END AS asset_currency, CASE WHEN NOT (r_asset_price IS NULL OR r_asset_price IN ('NaT', 'NaN', '')) THEN TRY_CAST(r_asset_price AS DECIMAL(18,4)) END AS asset_price, CASE WHEN NOT (r_asset_maturity_tms IS NULL OR r_asset_maturity_tms IN ('NaT', 'NaN', '')) AND NOT r_asset_maturity_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_asset_maturity_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_asset_maturity_tms AS TIMESTAMP) END END AS asset_maturity_tms, CASE WHEN NOT (r_txn_start_tms IS NULL OR r_txn_start_tms IN ('NaT', 'NaN', '')) AND NOT r_txn_start_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_txn_start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_txn_start_tms AS TIMESTAMP) END END AS txn_start_tms, CASE WHEN NOT (r_txn_end_tms IS NULL OR r_txn_end_tms IN ('NaT', 'NaN', '')) AND NOT r_txn_end_tms = '1000-01-01 00:00:00' THEN CASE WHEN regexp_full_match(r_txn_end_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_txn_end_tms AS TIMESTAMP) END END AS txn_end_tms, CASE WHEN NOT (r_is_latest_txn IS NULL OR r_is_latest_txn IN ('NaT', 'NaN', '')) THEN CASE WHEN r_is_latest_txn = 'True' THEN true WHEN r_is_latest_txn = 'False' THEN false END END AS is_latest_txn, file_name, line_no,
         ok AND NOT ((NOT (r_asset_id IS NULL OR r_asset_id IN ('NaT', 'NaN', '')) AND TRY_CAST(r_asset_id AS BIGINT) IS NULL) OR false OR false OR (NOT (r_start_tms IS NULL OR r_start_tms IN ('NaT', 'NaN', '')) AND NOT r_start_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_start_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_end_tms IS NULL OR r_end_tms IN ('NaT', 'NaN', '')) AND NOT r_end_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_end_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_end_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_last_chg_tms IS NULL OR r_last_chg_tms IN ('NaT', 'NaN', '')) AND NOT r_last_chg_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_last_chg_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_last_chg_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_is_current IS NULL OR r_is_current IN ('NaT', 'NaN', '')) AND CASE WHEN r_is_current = 'True' THEN true WHEN r_is_current = 'False' THEN false END IS NULL) OR false OR false OR (NOT (r_asset_price IS NULL OR r_asset_price IN ('NaT', 'NaN', '')) AND TRY_CAST(r_asset_price AS DECIMAL(18,4)) IS NULL) OR (NOT (r_asset_maturity_tms IS NULL OR r_asset_maturity_tms IN ('NaT', 'NaN', '')) AND NOT r_asset_maturity_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_asset_maturity_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_asset_maturity_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_txn_start_tms IS NULL OR r_txn_start_tms IN ('NaT', 'NaN', '')) AND NOT r_txn_start_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_txn_start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_txn_start_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_txn_end_tms IS NULL OR r_txn_end_tms IN ('NaT', 'NaN', '')) AND NOT r_txn_end_tms = '1000-01-01 00:00:00' AND CASE WHEN regexp_full_match(r_txn_end_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(r_txn_end_tms AS TIMESTAMP) END IS NULL) OR (NOT (r_is_latest_txn IS NULL OR r_is_latest_txn IN ('NaT', 'NaN', '')) AND CASE WHEN r_is_latest_txn = 'True' THEN true WHEN r_is_latest_txn = 'False' THEN false END IS NULL)) AS good
  FROM cells
)
SELECT asset_id, data_provider, data_provider_type, start_tms, end_tms, last_chg_tms, is_current, asset_country, asset_currency, asset_price, asset_maturity_tms, txn_start_tms, txn_end_tms, is_latest_txn, file_name, line_no FROM typed WHERE good
