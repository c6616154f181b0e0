WITH totals AS (
    SELECT side, unnest(['rows', 'confirmed', 'deaths', 'other_deaths', 'recovered']) AS metric,
        coalesce(unnest([n, qtd_confirmados, qtd_obitos, qtd_obitos_outros, qtd_curados]), 0)::BIGINT AS total
    FROM (
        SELECT 'loaded' AS side, count(*) AS n, sum(COLUMNS('^qtd_')) FROM case_measures
        UNION ALL SELECT 'stored', count(*), sum(COLUMNS('^qtd_')) FROM stored_fato
    )
)
SELECT facts.side AS target, metric, source.total AS source_total, facts.total AS fact_total,
    source_total = fact_total AS ok, bool_and(ok) OVER (PARTITION BY facts.side) AS all_ok
FROM totals facts JOIN totals source USING (metric)
WHERE source.side = 'loaded'
