WITH members AS (FROM extract_members WHERE dimension = 'dim_clinico'),
extended AS (
    SELECT * FROM stored_clinico
    UNION ALL BY NAME
    SELECT -1 AS sk_clinico, 'N/A' AS nk_clinico WHERE -1 NOT IN (SELECT sk_clinico FROM stored_clinico)
    UNION ALL BY NAME
    SELECT merged_key AS sk_clinico, natural_key AS nk_clinico, febre, dificuldade_respiratoria, tosse, coriza,
        dor_garganta, diarreia, cefaleia, COLUMNS('^comorbidade_'), ficou_internado, COLUMNS('^viagem_')
    FROM members JOIN cleaned ON src_order = first_seen WHERE is_new
)
SELECT filled.*, coalesce(n_rows, 0) AS n_rows
FROM (SELECT sk_clinico, coalesce(COLUMNS(* EXCLUDE (sk_clinico)), 'NÃO INFORMADO') FROM extended) filled
LEFT JOIN members ON natural_key = nk_clinico
