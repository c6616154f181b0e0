WITH cases AS (
    SELECT regional_saude, notified, if(closed < notified, notified, closed) AS ended
    FROM dated_facts WHERE qtd_confirmados = 1
)
SELECT regional_saude, day, count(*) FILTER (notified = day) AS opened, count(*) FILTER (ended = day) AS closed,
    count(*) FILTER (notified <= day AND (ended IS NULL OR ended > day)) AS still_open
FROM (SELECT regional_saude, unnest((SELECT list(day) FROM calendar)) AS day FROM cases GROUP BY regional_saude)
JOIN cases USING (regional_saude)
GROUP BY ALL
