WITH used AS (
    UNPIVOT (SELECT id_notificacao, COLUMNS('^fk_(.*)')::BIGINT AS "dim_\1" FROM stored_fato)
    ON COLUMNS('^dim_') INTO NAME dimension VALUE member_key
)
SELECT dimension, member_key, count(id_notificacao) AS facts,
    min(id_notificacao) AS first_id, max(id_notificacao) AS last_id
FROM stored_members LEFT JOIN used USING (dimension, member_key)
GROUP BY ALL
