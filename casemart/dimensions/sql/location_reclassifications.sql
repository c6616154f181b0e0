SELECT nk_localidade, region AS new_region, merged_key AS new_key, sk_localidade AS old_key,
    regional_saude AS old_region, n_rows
FROM extract_members JOIN stored_localidade ON nk_localidade = natural_key
WHERE dimension = 'dim_localidade' AND is_new AND flg_atual
QUALIFY sk_localidade = max(sk_localidade) OVER (PARTITION BY nk_localidade)
