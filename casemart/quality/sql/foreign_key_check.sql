WITH used AS (UNPIVOT (SELECT COLUMNS('^fk_')::BIGINT FROM stored_fato) ON COLUMNS(*) INTO NAME fk_column VALUE fk),
targets AS (SELECT dimension, member_key FROM stored_members UNION ALL SELECT 'dim_tempo', sk_tempo FROM calendar)
SELECT fk_column,
    count(*) FILTER (fk = -1) AS default_facts,
    count(member_key) FILTER (fk <> -1) AS matched_facts,
    count(*) FILTER (fk <> -1 AND member_key IS NULL) AS orphan_facts,
    count(DISTINCT fk) FILTER (fk <> -1 AND member_key IS NULL) AS orphan_keys
FROM (SELECT column_name AS fk_column FROM (DESCRIBE SELECT COLUMNS('^fk_') FROM stored_fato))
LEFT JOIN used USING (fk_column)
LEFT JOIN targets
    ON member_key = fk AND dimension = if(fk_column LIKE 'fk_tempo%', 'dim_tempo', replace(fk_column, 'fk_', 'dim_'))
GROUP BY fk_column
