SELECT faixa_etaria, comorbidity,
    count(*) FILTER (answer = 'SIM') AS cases_with,
    coalesce(sum(qtd_obitos) FILTER (answer = 'SIM'), 0)::BIGINT AS deaths_with,
    count(*) FILTER (answer = 'NÃO') AS cases_without,
    coalesce(sum(qtd_obitos) FILTER (answer = 'NÃO'), 0)::BIGINT AS deaths_without,
    (deaths_with / nullif(cases_with, 0)) / (nullif(deaths_without, 0) / nullif(cases_without, 0)) AS risk_ratio
FROM (UNPIVOT wide_facts ON COLUMNS('^comorbidade_') INTO NAME comorbidity VALUE answer)
WHERE qtd_confirmados = 1 AND sk_paciente IS NOT NULL
GROUP BY faixa_etaria, comorbidity
