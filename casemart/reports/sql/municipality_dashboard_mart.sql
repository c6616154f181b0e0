SELECT scope AS municipio, panel,
    if(panel = 'outcome', cells.col_label, cells.row_label) AS row_label,
    if(panel = 'outcome', '', cells.col_label) AS col_label,
    value
FROM cells WHERE source = 'star' AND scope IN (SELECT municipio FROM located_facts)
