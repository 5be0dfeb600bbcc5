-- Assets per agency, year, rating on 1 January and rating on the following 1 January.
WITH latest AS (
  SELECT *, coalesce(a_timstamp, last_chg_tms) AS eff
  FROM rating_log
  QUALIFY row_number() OVER (
    PARTITION BY asset_id, qlty_rat_srce_typ, start_tms
    ORDER BY coalesce(a_timstamp, last_chg_tms) DESC, log_seq DESC) = 1
), per_day AS (
  SELECT *, CAST(start_tms AS DATE) AS start_day
  FROM latest
  WHERE a_enttyp IS NOT NULL AND a_enttyp <> 'DL'
  QUALIFY row_number() OVER (PARTITION BY asset_id, qlty_rat_srce_typ, start_day ORDER BY eff DESC, log_seq DESC) = 1
), timeline AS (
  SELECT asset_id, qlty_rat_srce_typ, rating_value, start_day,
         coalesce(CAST(end_tms AS DATE), lead(start_day) OVER (
           PARTITION BY asset_id, qlty_rat_srce_typ ORDER BY start_day) - INTERVAL 1 DAY) AS end_day
  FROM per_day
), years AS (
  SELECT CAST(y AS INT) AS year, make_date(y, 1, 1) AS day
  FROM (SELECT min(year(start_tms)) AS lo, max(coalesce(a_timstamp, last_chg_tms)) AS hi FROM rating_log),
       LATERAL (SELECT unnest(range(lo, year(hi) + 1)) AS y)
), held AS (
  SELECT asset_id, qlty_rat_srce_typ, year, trim(rating_value) AS rating
  FROM years JOIN timeline ON start_day <= day AND (end_day IS NULL OR day <= end_day)
  QUALIFY row_number() OVER (PARTITION BY asset_id, qlty_rat_srce_typ, year ORDER BY start_day DESC) = 1
)
SELECT a.qlty_rat_srce_typ, a.year, a.rating AS from_rating, b.rating AS to_rating, count(*) AS assets
FROM held a
LEFT JOIN held b ON b.asset_id = a.asset_id AND b.qlty_rat_srce_typ = a.qlty_rat_srce_typ AND b.year = a.year + 1
WHERE a.rating IS NOT NULL AND a.year < (SELECT max(year) FROM years)
GROUP BY ALL
