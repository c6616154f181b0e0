WITH weeks AS (
    SELECT regional_saude, date_trunc('week', notified)::DATE AS week_start, test_name,
        count(*) AS tested, count(*) FILTER (result = 'POSITIVO') AS positive, positive / tested * 100 AS pct
    FROM (UNPIVOT dated_facts ON COLUMNS('^resultado_') INTO NAME test_name VALUE result)
    WHERE result IN ('POSITIVO', 'NEGATIVO')
    GROUP BY 1, 2, 3
)
SELECT this.*, previous.pct AS previous_pct
FROM weeks this LEFT JOIN weeks previous
    ON (previous.regional_saude, previous.test_name, previous.week_start)
        = (this.regional_saude, this.test_name, this.week_start - 7)
