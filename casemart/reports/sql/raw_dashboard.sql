SELECT panel, row_label, col_label, value FROM cells
WHERE source = 'raw' AND scope = '' AND (panel <> 'pyramid' OR col_label IN ('M', 'F'))
