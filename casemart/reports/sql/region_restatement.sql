SELECT year(notified)::INT AS ano, regional_saude AS recorded_region,
    coalesce(latest, regional_saude) AS current_region,
    count(*) AS total, sum(qtd_confirmados)::BIGINT AS confirmed, sum(qtd_obitos)::BIGINT AS deaths
FROM dated_facts LEFT JOIN (
    SELECT nk_localidade, arg_max(regional_saude, sk_localidade) AS latest
    FROM stored_localidade WHERE flg_atual GROUP BY ALL
) USING (nk_localidade)
GROUP BY ALL
