WITH cases AS (
    SELECT *, evolucao IN ('ÓBITO PELO COVID-19', 'ÓBITO POR OUTRAS CAUSAS') AS is_death
    FROM cleaned JOIN case_days USING (src_order)
)
SELECT src_order, 'unreadable_date' AS rule FROM read_dates WHERE day IS NULL AND written <> 'NÃO INFORMADO'
UNION SELECT src_order, 'outside_calendar' FROM read_dates WHERE year(day) NOT BETWEEN 2020 AND 2026
UNION SELECT src_order, 'closed_before_notified' FROM cases WHERE closed < notified
UNION SELECT src_order, 'death_without_date' FROM cases WHERE is_death AND died IS NULL
UNION SELECT src_order, 'date_without_death' FROM cases WHERE NOT is_death AND died IS NOT NULL
