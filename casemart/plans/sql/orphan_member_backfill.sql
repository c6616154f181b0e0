WITH members (dimension, member_key, natural_key, attributes) AS (
    SELECT 'dim_localidade', sk_localidade, nk_localidade, [municipio, bairro, regional_saude, estado]
        FROM stored_localidade
    UNION ALL SELECT 'dim_paciente', sk_paciente, nk_paciente,
        list_value(*COLUMNS(* EXCLUDE (sk_paciente, nk_paciente))) FROM stored_paciente
    UNION ALL SELECT 'dim_exame', sk_exame, nk_exame,
        list_value(*COLUMNS(* EXCLUDE (sk_exame, nk_exame))) FROM stored_exame
    UNION ALL SELECT 'dim_classificacao_evolucao', sk_classificacao_evolucao, nk_classificacao_evolucao,
        [classificacao, evolucao, criterio_confirmacao, status_notificacao] FROM stored_classificacao
    UNION ALL SELECT 'dim_clinico', sk_clinico, nk_clinico,
        list_value(*COLUMNS(* EXCLUDE (sk_clinico, nk_clinico))) FROM stored_clinico
),
used AS (
    SELECT replace(fk_column, 'fk_', 'dim_') AS dimension, member_key, count(*) AS facts
    FROM (
        UNPIVOT stored_fato ON fk_localidade, fk_paciente, fk_exame, fk_classificacao_evolucao, fk_clinico
        INTO NAME fk_column VALUE member_key
    ) GROUP BY ALL
),
defaults (dimension, unknown_attributes) AS (
    VALUES ('dim_localidade', list_append(repeat(['NÃO INFORMADO'], 3), 'ES')),
        ('dim_paciente', repeat(['NÃO INFORMADO'], 8)), ('dim_exame', repeat(['NÃO INFORMADO'], 5)),
        ('dim_classificacao_evolucao', repeat(['NÃO INFORMADO'], 4)), ('dim_clinico', repeat(['NÃO INFORMADO'], 16))
)
SELECT dimension, member_key,
    coalesce(members.natural_key, if(member_key = -1, 'N/A', 'INFERRED:' || member_key)) AS natural_key,
    coalesce(attributes, unknown_attributes) AS attributes, members.natural_key IS NULL AS inferred,
    coalesce(facts, 0) AS facts
FROM members FULL JOIN used USING (dimension, member_key) JOIN defaults USING (dimension)
