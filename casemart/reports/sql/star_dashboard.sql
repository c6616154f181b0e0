SELECT panel, row_label, col_label, value FROM cells WHERE source = 'star' AND scope = ''
