WITH chosen AS (FROM located_facts WHERE municipio = 'SERRA'),
missing AS (
    SELECT count(*) FILTER (evolucao = 'NÃO INFORMADO') AS evolucao,
        coalesce(count_if(COLUMNS('^fk_tempo_[^n].*') = -1), 0)::BIGINT AS "\0"
    FROM chosen WHERE sk_classificacao_evolucao IS NOT NULL
)
SELECT panel, row_label, col_label, value FROM cells WHERE source = 'star' AND scope = 'SERRA' AND panel <> 'kpi'
UNION ALL SELECT 'shape', 'rows', '', count(*) FROM chosen
UNION ALL SELECT 'missing', name, '', value FROM (UNPIVOT missing ON COLUMNS(*))
