WITH loaded AS (
    SELECT nk_localidade, municipio,
        if(municipio = 'LINHARES' AND notified >= DATE '2022-07-01', 'CENTRAL', regional_saude) AS regional_saude,
        min(src_order) AS first_seen, count(*) AS facts
    FROM case_regions JOIN case_days USING (src_order) JOIN case_natural_keys USING (src_order) GROUP BY 1, 2, 3
),
versions AS (
    SELECT sk_localidade, nk_localidade, municipio, regional_saude, false AS added FROM stored_localidade
    UNION ALL
    SELECT (SELECT greatest(max(sk_localidade), -1) FROM stored_localidade) + row_number() OVER (ORDER BY first_seen),
        nk_localidade, municipio, regional_saude, true
    FROM loaded ANTI JOIN stored_localidade USING (nk_localidade, regional_saude)
),
counted AS (
    SELECT v.*, coalesce(facts, 0) AS facts, v.municipio = 'LINHARES' AND regional_saude = 'CENTRAL' AS is_central
    FROM versions v LEFT JOIN loaded USING (nk_localidade, regional_saude)
)
SELECT nk_localidade, lag(sk_localidade) OVER place AS old_key, lag(regional_saude) OVER place AS old_region,
    lag(facts) OVER place AS old_facts, sk_localidade AS new_key, regional_saude AS new_region, facts AS new_facts,
    if(is_central, DATE '2022-07-01', DATE '2021-01-01') AS changed_on
FROM counted
WINDOW place AS (
    PARTITION BY nk_localidade
    ORDER BY is_central OR municipio = 'ANCHIETA' AND regional_saude = 'METROPOLITANA', sk_localidade
)
QUALIFY old_key IS NOT NULL AND (added OR lag(added) OVER place)
