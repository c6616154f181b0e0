WITH numbered AS (
    SELECT row_number() OVER (ORDER BY batch, src_order) AS id_notificacao, coalesce(upper(regexp_replace(
        COLUMNS('^data_'), '^[\x09-\x0D\x1C-\x20\x85\xA0]+|[\x09-\x0D\x1C-\x20\x85\xA0]+$', '', 'g'
    )), '')
    FROM (SELECT 1 AS batch, * FROM notifications UNION ALL BY NAME SELECT 2 AS batch, * FROM later_entries)
),
keyed AS (
    SELECT *, coalesce(strftime(CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?)?|\d{4}/\d\d?/\d\d?')
            THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d'])
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}')
            THEN try_strptime(written, ['%d/%m/%Y', '%d.%m.%Y'])
    END, '%Y%m%d')::INT, -1) AS date_key
    FROM (UNPIVOT numbered ON COLUMNS('^data_') INTO NAME role VALUE written)
)
SELECT id_notificacao,
    max(date_key) FILTER (role = 'data_notificacao') AS fk_tempo_notificacao,
    max(date_key) FILTER (role = 'data_cadastro') AS fk_tempo_cadastro,
    max(date_key) FILTER (role = 'data_diagnostico') AS fk_tempo_diagnostico,
    max(date_key) FILTER (role = 'data_encerramento') AS fk_tempo_encerramento,
    max(date_key) FILTER (role = 'data_obito') AS fk_tempo_obito,
    (count(*) FILTER (date_key = -1 AND written NOT IN ('', 'NÃO INFORMADO')))::INT AS unreadable_dates
FROM keyed GROUP BY id_notificacao
