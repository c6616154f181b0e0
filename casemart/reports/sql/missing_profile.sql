SELECT municipality_filter, count(id_notificacao) AS n_rows,
    count(*) FILTER (fk_tempo_cadastro = -1) AS no_registration,
    count(*) FILTER (fk_tempo_diagnostico = -1) AS no_diagnosis,
    count(*) FILTER (fk_tempo_encerramento = -1) AS no_closure,
    count(*) FILTER (fk_tempo_obito = -1) AS no_death_date,
    count(*) FILTER (evolucao = 'NÃO INFORMADO') AS no_outcome
FROM filters LEFT JOIN (FROM filtered_facts WHERE evolucao IS NOT NULL) USING (municipality_filter)
GROUP BY municipality_filter
