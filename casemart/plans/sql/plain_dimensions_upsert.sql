WITH kept (dimension, member_key, natural_key, attributes) AS (
    SELECT 'dim_paciente', sk_paciente, nk_paciente, [*COLUMNS(* EXCLUDE (sk_paciente, nk_paciente))]
    FROM stored_paciente
    UNION ALL
    SELECT 'dim_exame', sk_exame, nk_exame, [*COLUMNS(* EXCLUDE (sk_exame, nk_exame))] FROM stored_exame
    UNION ALL
    SELECT 'dim_classificacao_evolucao', sk_classificacao_evolucao, nk_classificacao_evolucao,
        [classificacao, evolucao, criterio_confirmacao, status_notificacao]
    FROM stored_classificacao
),
widths (dimension, width) AS (VALUES ('dim_paciente', 8), ('dim_exame', 5), ('dim_classificacao_evolucao', 4))
SELECT *, false AS is_new FROM kept
UNION ALL
SELECT dimension, -1, 'N/A', repeat(['NÃO INFORMADO'], width), true
FROM widths ANTI JOIN (FROM kept WHERE member_key = -1) USING (dimension)
UNION ALL
SELECT dimension, merged_key, natural_key, CASE dimension
        WHEN 'dim_paciente' THEN [faixa_etaria, sexo, raca_cor, escolaridade, gestante, profissional_saude,
            possui_deficiencia, morador_de_rua]
        WHEN 'dim_exame' THEN [resultado_rt_pcr, resultado_teste_rapido, resultado_sorologia, resultado_sorologia_igg,
            tipo_teste_rapido]
        ELSE [classificacao, evolucao, criterio_confirmacao, status_notificacao]
    END, true
FROM extract_members JOIN widths USING (dimension) JOIN cleaned ON src_order = first_seen
WHERE is_new
