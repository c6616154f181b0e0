WITH chosen AS (FROM raw_rows WHERE upper(municipio) = 'SERRA'),
missing AS (SELECT coalesce(count_if(COLUMNS('^data_[^n].*|^evolucao') = 'Não Informado'), 0) AS "\0" FROM chosen)
SELECT panel, row_label, col_label, value FROM cells WHERE source = 'raw' AND scope = 'SERRA' AND panel <> 'kpi'
UNION ALL SELECT 'shape', unnest(['rows', 'columns']), '', unnest([count(*), 41]) FROM chosen
UNION ALL SELECT 'missing', name, '', value FROM (UNPIVOT missing ON COLUMNS(*))
