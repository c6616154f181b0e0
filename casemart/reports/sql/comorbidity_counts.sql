SELECT municipality_filter, comorbidity, coalesce(value, 0)::BIGINT AS n,
    row_number() OVER (PARTITION BY municipality_filter ORDER BY n, comorbidity)::INT AS position
FROM (SELECT *, unnest(['Pulmão', 'Cardio', 'Renal', 'Diabetes', 'Tabagismo', 'Obesidade']) AS comorbidity FROM filters)
LEFT JOIN cells ON source = 'star' AND panel = 'comorbidity' AND scope = municipality_filter AND row_label = comorbidity
