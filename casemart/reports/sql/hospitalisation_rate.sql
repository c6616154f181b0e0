SELECT municipality_filter, faixa_etaria,
    count(*) FILTER (ficou_internado = 'SIM') AS hospitalised, count(*) AS total, hospitalised / total * 100 AS pct,
    row_number() OVER (
        PARTITION BY municipality_filter
        ORDER BY coalesce(try_cast(regexp_extract(faixa_etaria, '\d+') AS DOUBLE), 999), faixa_etaria
    )::INT AS position
FROM filtered_facts WHERE ficou_internado <> 'NÃO INFORMADO' AND sk_paciente IS NOT NULL
GROUP BY municipality_filter, faixa_etaria
