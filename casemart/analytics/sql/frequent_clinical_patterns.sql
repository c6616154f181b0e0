WITH RECURSIVE cases AS (FROM cleaned WHERE classificacao = 'CONFIRMADOS'),
items AS (
    SELECT src_order, evolucao, item FROM (
        UNPIVOT cases
        ON febre, dificuldade_respiratoria, tosse, coriza, dor_garganta, diarreia, cefaleia, COLUMNS('^comorbidade_')
        INTO NAME item VALUE answer
    ) WHERE answer = 'SIM'
),
item_sets AS (
    SELECT src_order, evolucao, item AS last_item, item AS pattern, 1 AS n_items FROM items
    UNION ALL
    SELECT src_order, items.evolucao, item, pattern || '+' || item, n_items + 1
    FROM item_sets JOIN items USING (src_order) WHERE item > last_item
)
SELECT pattern, n_items, count(*) AS cases, count(*) FILTER (evolucao = 'ÓBITO PELO COVID-19') AS deaths,
    deaths / count(*) * 100 AS fatality_pct
FROM item_sets
GROUP BY pattern, n_items HAVING count(*) * 200 >= (SELECT count(*) FROM cases)
