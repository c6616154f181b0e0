WITH days AS (
    SELECT municipio, unnest(generate_series(min(notified), max(notified), INTERVAL 1 DAY))::DATE AS notified
    FROM dated_facts GROUP BY municipio
),
daily AS (
    SELECT municipio, notified AS day, coalesce(sum(qtd_confirmados), 0)::BIGINT AS confirmed
    FROM days LEFT JOIN dated_facts USING (municipio, notified) GROUP BY ALL
)
SELECT *, sum(confirmed) OVER (by_day ROWS 6 PRECEDING) / 7 AS avg_7d,
    (sum(confirmed) OVER by_day)::BIGINT AS cumulative
FROM daily
WINDOW by_day AS (PARTITION BY municipio ORDER BY day)
