SELECT municipio, stage, negative, coalesce(len(delays), 0) AS n, list_avg(delays) AS mean_days,
    delays[(n * 50 + 99) // 100] AS p50, delays[(n * 90 + 99) // 100] AS p90, delays[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT municipio, stage, count(*) FILTER (reached < notified) AS negative,
        list_sort(list((reached - notified)::INT) FILTER (reached >= notified)) AS delays
    FROM (UNPIVOT dated_facts ON registered, closed, died INTO NAME stage VALUE reached)
    GROUP BY municipio, stage
)
