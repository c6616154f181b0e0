WITH key_values (check_name, parts) AS (
    SELECT replace(replace(dimension, 'dim_', 'stored_'), '_evolucao', ''), [member_key::TEXT] FROM stored_members
    UNION ALL SELECT 'stored_fato', [id_notificacao::TEXT] FROM stored_fato
    UNION ALL SELECT 'location_version', [nk_localidade, versao::TEXT] FROM stored_localidade
    UNION ALL SELECT 'notification_identity', [data_notificacao, idade_na_data_notificacao, municipio, bairro, sexo]
        FROM notifications
),
counted AS (
    SELECT check_name, parts, list_count(parts) < len(parts) AS has_null, count(*) AS n FROM key_values GROUP BY ALL
)
SELECT check_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_rows,
    count(*) FILTER (n > 1 AND NOT has_null) AS repeated_keys,
    coalesce(sum(n) FILTER (n > 1 AND NOT has_null), 0)::BIGINT AS repeated_rows,
    null_rows = 0 AND repeated_keys = 0 AS ok
FROM unnest([
    'stored_fato', 'stored_localidade', 'stored_paciente', 'stored_exame', 'stored_classificacao', 'stored_clinico',
    'location_version', 'notification_identity'
]) checks (check_name)
LEFT JOIN counted USING (check_name)
GROUP BY check_name
