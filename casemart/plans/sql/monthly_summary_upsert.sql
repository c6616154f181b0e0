SELECT municipio, ano_mes, count(*) AS total,
    sum(qtd_confirmados)::BIGINT AS confirmed, sum(qtd_obitos)::BIGINT AS deaths,
    if(count(DISTINCT side) = 2, 'updated', any_value(side)) AS action
FROM (
    SELECT 'kept' AS side, municipio, ano_mes, qtd_confirmados, qtd_obitos FROM dated_facts
    UNION ALL
    SELECT 'inserted', municipio, strftime(notified, '%Y-%m'), qtd_confirmados, qtd_obitos
    FROM cleaned JOIN case_days USING (src_order) JOIN case_measures USING (src_order)
    WHERE year(notified) BETWEEN 2020 AND 2026
)
GROUP BY ALL
