WITH contents AS (SELECT src_order, [*COLUMNS(* EXCLUDE (src_order))] AS content FROM cleaned),
forms AS (SELECT src_order, [*COLUMNS(* EXCLUDE (src_order))] AS form FROM notifications)
SELECT min(src_order) AS first_src_order, max(src_order) AS last_src_order, count(*) AS copies,
    count(DISTINCT form) AS raw_forms
FROM contents JOIN forms USING (src_order)
GROUP BY content HAVING count(*) > 1
