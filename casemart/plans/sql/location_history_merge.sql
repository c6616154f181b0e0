WITH added AS (
    SELECT merged_key AS sk_localidade, * EXCLUDE (fresh_key, merged_key, is_new) FROM extract_places WHERE is_new
),
touched AS (
    SELECT *, row_number() OVER (
        PARTITION BY nk_localidade ORDER BY municipio = 'ANCHIETA' AND regional_saude = 'METROPOLITANA', sk_localidade
    )::INT AS n, n = count(*) OVER (PARTITION BY nk_localidade) AS is_last
    FROM (FROM stored_localidade SEMI JOIN added USING (nk_localidade) UNION ALL BY NAME FROM added)
)
SELECT * REPLACE (data_inicio::TEXT AS data_inicio, data_fim::TEXT AS data_fim)
FROM stored_localidade ANTI JOIN added USING (nk_localidade)
UNION ALL
SELECT sk_localidade, municipio, bairro, regional_saude, estado, nk_localidade,
    if(n = 1, '2020-01-01', '2021-01-01'), if(is_last, '9999-12-31', '2020-12-31'), n, is_last
FROM touched
UNION ALL
SELECT -1, 'NÃO INFORMADO', 'NÃO INFORMADO', 'NÃO INFORMADO', 'ES', 'N/A', '1900-01-01', '9999-12-31', 1, true
WHERE -1 NOT IN (SELECT sk_localidade FROM stored_localidade)
