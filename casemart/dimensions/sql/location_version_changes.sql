SELECT nk_localidade, lag(sk_localidade) OVER place AS old_key, lag(regional_saude) OVER place AS old_region,
    sk_localidade AS new_key, regional_saude AS new_region, data_inicio AS changed_on,
    nk_localidade IN (SELECT nk_localidade FROM history_faults) AS flawed
FROM stored_localidade
WINDOW place AS (PARTITION BY nk_localidade ORDER BY versao, sk_localidade)
QUALIFY old_key IS NOT NULL
