WITH added AS (
    SELECT strftime(d, '%Y%m%d')::INT AS sk_tempo, d::DATE AS day
    FROM generate_series(DATE '2027-01-01', DATE '2031-12-31', INTERVAL 1 DAY) AS days (d)
)
SELECT sk_tempo, coalesce(fk_column, '') AS fk_column, coalesce(id_notificacao, -1) AS id_notificacao,
    day AS data, year(day)::INT AS ano, month(day)::INT AS mes, upper(monthname(day)) AS mes_nome,
    dayofmonth(day)::INT AS dia, (isodow(day) % 7)::INT AS dia_semana, upper(dayname(day)) AS dia_semana_nome,
    quarter(day)::INT AS trimestre, if(month(day) <= 6, 1, 2) AS semestre, strftime(day, '%Y-%m') AS ano_mes
FROM added LEFT JOIN (UNPIVOT stored_fato ON COLUMNS('^fk_tempo_') INTO NAME fk_column VALUE sk_tempo) USING (sk_tempo)
