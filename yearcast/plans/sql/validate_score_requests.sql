-- Status of each typed scoring request (full-width digits are the only non-ASCII digits typed).
WITH r AS (
  SELECT *, translate(lowest_year, '０１２３４５６７８９', '0123456789') AS y,
            translate(interval, '０１２３４５６７８９', '0123456789') AS w
  FROM score_requests),
c AS (
  SELECT request_id, model_name, y, w, CASE
      WHEN lower(model_name) = 'q' THEN 'quit'
      WHEN model_name = '' OR model_name NOT IN (SELECT dir_name FROM model_dirs) THEN 'unknown_model'
      WHEN lowest_year IS NULL OR NOT regexp_full_match(y, '[+-]?[0-9]+')
           OR NOT coalesce(TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_year'
      WHEN interval IS NULL OR NOT regexp_full_match(w, '[+-]?[0-9]+')
           OR NOT coalesce(TRY_CAST(w AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_interval'
      ELSE 'ok' END AS status
  FROM r)
SELECT request_id, status, CASE WHEN status = 'ok' THEN CAST(y AS INTEGER) END AS lowest_year_value, CASE WHEN status = 'ok' THEN abs(CAST(w AS INTEGER)) END AS width FROM c
