SELECT fresh_key AS sk_localidade, municipio, bairro, regional_saude, estado, nk_localidade,
    if(moved AND regional_saude = 'METROPOLITANA', '2021-01-01', '2020-01-01') AS data_inicio,
    if(moved AND regional_saude = 'SUL', '2020-12-31', '9999-12-31') AS data_fim,
    if(moved AND regional_saude = 'METROPOLITANA', 2, 1) AS versao,
    NOT (moved AND regional_saude = 'SUL') AS flg_atual
FROM (SELECT *, count(*) OVER (PARTITION BY nk_localidade) = 2 AS moved FROM extract_places)
UNION ALL
VALUES (-1, 'NÃO INFORMADO', 'NÃO INFORMADO', 'NÃO INFORMADO', 'ES', 'N/A', '1900-01-01', '9999-12-31', 1, true)
