WITH tables (table_name, n_columns, fixed_rows, default_rows) AS (
    VALUES ('dim_tempo', 11, 2558, 1), ('dim_localidade', 10, 1, 1), ('dim_paciente', 10, 1, 1), ('dim_exame', 7, 1, 1),
        ('dim_classificacao_evolucao', 6, 1, 1), ('dim_clinico', 18, 1, 1), ('fato_notificacoes', 17, 0, 0)
),
other_rows (table_name, own_key) AS (
    SELECT dimension, member_key FROM stored_members WHERE member_key <> -1
    UNION ALL SELECT 'fato_notificacoes', id_notificacao FROM stored_fato
)
SELECT 'empty' AS start_state, table_name, n_columns, fixed_rows AS n_rows, default_rows FROM tables
UNION ALL
SELECT 'stored', table_name, n_columns, fixed_rows + count(own_key), default_rows + count(*) FILTER (own_key = -1)
FROM tables LEFT JOIN other_rows USING (table_name)
GROUP BY table_name, n_columns, fixed_rows, default_rows
