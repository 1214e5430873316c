-- Most recently modified saved model per family, ties to the greatest name.
WITH p AS (
  SELECT dir_name, modified_at, regexp_extract(dir_name, '^([A-Za-z]+)_', 1) AS family,
         CAST(regexp_extract(dir_name, '_([^_]+)_', 1) AS DOUBLE) AS mae,
         CAST(regexp_extract(dir_name, '_([0-9]+)$', 1) AS INTEGER) AS split_year
  FROM model_dirs
  WHERE regexp_matches(dir_name, '^(RandomForest|GBT|LinReg)_([0-9]+\.[0-9]+([eE][+-]?[0-9]+)?)_([0-9]+)$')),
r AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY modified_at DESC, dir_name DESC) AS rn FROM p)
SELECT family, dir_name, mae, split_year, modified_at FROM r WHERE rn = 1
