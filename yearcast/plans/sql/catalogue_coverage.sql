-- Stored models and scored models matched by exact name.
WITH s AS (SELECT model AS name, count(*) AS n FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY model),
m AS (SELECT dir_name AS name FROM model_dirs
      WHERE regexp_matches(dir_name, '^(RandomForest|GBT|LinReg)_([0-9]+\.[0-9]+([eE][+-]?[0-9]+)?)_([0-9]+)$')),
names AS (SELECT name FROM m UNION SELECT name FROM s)
SELECT names.name, names.name IN (SELECT dir_name FROM model_dirs) AS in_store, coalesce(s.n, 0) AS n_scored
FROM names LEFT JOIN s ON names.name = s.name
