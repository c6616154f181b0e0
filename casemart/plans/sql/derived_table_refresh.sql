WITH counted (municipio, is_dated, was_stored) AS (
    SELECT municipio, notified IS NOT NULL, true FROM located_facts
    UNION ALL
    SELECT municipio, year(notified) BETWEEN 2020 AND 2026, false FROM cleaned JOIN case_days USING (src_order)
    UNION ALL
    -- Stored facts without a location may match one that the load adds, or the default row that it supplies.
    SELECT added.municipio, notified IS NOT NULL, false
    FROM wide_facts JOIN (
        SELECT merged_key, municipio FROM extract_places WHERE is_new UNION ALL VALUES (-1, 'NÃO INFORMADO')
    ) AS added ON fk_localidade = merged_key
    WHERE sk_localidade IS NULL
),
totals AS (
    SELECT derived_table, municipio, count(*) FILTER (was_stored) AS at_first, count(*) AS at_last
    FROM (SELECT *, unnest(if(is_dated, ['mart', 'summary'], ['mart'])) AS derived_table FROM counted) GROUP BY ALL
)
SELECT 'built' AS stage, derived_table, municipio, at_first AS stored_total, at_first AS live_total, false AS stale
FROM totals WHERE at_first > 0
UNION ALL SELECT 'appended', derived_table, municipio, at_first, at_last, EXISTS (FROM notifications) FROM totals
UNION ALL SELECT 'refreshed', derived_table, municipio, at_last, at_last, false FROM totals
