-- Each customer's whole-timeline fill at its last row.
WITH v AS (
  SELECT cust_id, CASE WHEN regexp_full_match(start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR regexp_full_match(start_tms, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(start_tms, 'T', ' ') AS TIMESTAMP) END AS start_tms,
         CASE WHEN regexp_full_match(last_chg_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR regexp_full_match(last_chg_tms, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(last_chg_tms, 'T', ' ') AS TIMESTAMP) END AS last_chg_tms,
         datacol1, datacol2, datacol3, row_seq
  FROM cust_versions
), filled AS (
  SELECT cust_id, start_tms, last_chg_tms,
         last_value(datacol1 IGNORE NULLS) OVER (PARTITION BY cust_id ORDER BY start_tms ASC NULLS FIRST, last_chg_tms ASC NULLS FIRST, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS datacol1,
         last_value(datacol2 IGNORE NULLS) OVER (PARTITION BY cust_id ORDER BY start_tms ASC NULLS FIRST, last_chg_tms ASC NULLS FIRST, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS datacol2,
         last_value(datacol3 IGNORE NULLS) OVER (PARTITION BY cust_id ORDER BY start_tms ASC NULLS FIRST, last_chg_tms ASC NULLS FIRST, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS datacol3,
         row_seq
  FROM v
)
SELECT * FROM filled
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY start_tms DESC NULLS LAST,
                           last_chg_tms DESC NULLS LAST, row_seq DESC) = 1
