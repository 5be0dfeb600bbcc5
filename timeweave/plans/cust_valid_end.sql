-- Valid end of each customer version: a microsecond before the next distinct start.
WITH v AS (
  SELECT cust_id, CASE WHEN regexp_full_match(start_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR regexp_full_match(start_tms, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(start_tms, 'T', ' ') AS TIMESTAMP) END AS start_tms,
         CASE WHEN regexp_full_match(last_chg_tms, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR regexp_full_match(last_chg_tms, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(last_chg_tms, 'T', ' ') AS TIMESTAMP) END AS last_chg_tms,
         datacol1, datacol2, datacol3, row_seq
  FROM cust_versions
)
SELECT v.cust_id, v.start_tms, v.last_chg_tms,
       (SELECT min(w.start_tms) FROM v w WHERE w.cust_id = v.cust_id AND w.start_tms > v.start_tms)
         - INTERVAL 1 MICROSECOND AS end_tms,
       v.row_seq
FROM v
