SELECT municipality_filter, count(id_notificacao) AS total,
    coalesce(sum(qtd_confirmados), 0)::BIGINT AS confirmed,
    coalesce(sum(qtd_obitos), 0)::BIGINT AS deaths,
    coalesce(sum(qtd_curados), 0)::BIGINT AS recovered,
    if(confirmed = 0, 0, deaths / confirmed * 100) AS fatality_pct
FROM filters LEFT JOIN filtered_facts USING (municipality_filter)
GROUP BY municipality_filter
