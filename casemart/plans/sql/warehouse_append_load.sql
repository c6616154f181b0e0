SELECT * FROM stored_fato
UNION ALL
SELECT * EXCLUDE (warehouse)
    REPLACE (id_notificacao + (SELECT coalesce(max(id_notificacao), 0) FROM stored_fato) AS id_notificacao)
FROM loaded_facts WHERE warehouse = 'stored'
