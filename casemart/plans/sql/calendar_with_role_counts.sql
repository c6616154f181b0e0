WITH dim_tempo AS (
    SELECT sk_tempo, day AS data, year(day)::INT AS ano, month(day)::INT AS mes, upper(monthname(day)) AS mes_nome,
        dayofmonth(day)::INT AS dia, (isodow(day) % 7)::INT AS dia_semana, upper(dayname(day)) AS dia_semana_nome,
        quarter(day)::INT AS trimestre, if(month(day) <= 6, 1, 2) AS semestre, strftime(day, '%Y-%m') AS ano_mes
    FROM calendar
    UNION ALL
    VALUES (-1, DATE '1900-01-01', 1900, 1, 'NÃO INFORMADO', 1, 1, 'NÃO INFORMADO', 1, 1, '1900-01')
)
SELECT *,
    (SELECT count(*) FROM stored_fato WHERE fk_tempo_notificacao = sk_tempo) AS notified,
    (SELECT count(*) FROM stored_fato WHERE fk_tempo_cadastro = sk_tempo) AS registered,
    (SELECT count(*) FROM stored_fato WHERE fk_tempo_diagnostico = sk_tempo) AS diagnosed,
    (SELECT count(*) FROM stored_fato WHERE fk_tempo_encerramento = sk_tempo) AS closed,
    (SELECT count(*) FROM stored_fato WHERE fk_tempo_obito = sk_tempo) AS died
FROM dim_tempo
