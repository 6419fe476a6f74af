WITH t AS (SELECT DISTINCT cie10_code FROM phrases WHERE cie10_code IS NOT NULL),
     f AS (SELECT DISTINCT cie10_code FROM fact_rows WHERE cie10_code IS NOT NULL)
SELECT (SELECT count(*) FROM t) AS in_text, (SELECT count(*) FROM f) AS in_facts,
       (SELECT count(*) FROM t JOIN f USING (cie10_code)) AS in_both
