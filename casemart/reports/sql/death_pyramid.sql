SELECT municipality_filter, faixa_etaria,
    count(*) FILTER (sexo = 'M') AS male, count(*) FILTER (sexo = 'F') AS female, -male AS male_signed,
    row_number() OVER (
        PARTITION BY municipality_filter
        ORDER BY coalesce(try_cast(regexp_extract(faixa_etaria, '\d+') AS DOUBLE), 999), faixa_etaria
    )::INT AS position
FROM filtered_facts WHERE evolucao = 'ÓBITO PELO COVID-19' AND sexo IN ('M', 'F')
GROUP BY municipality_filter, faixa_etaria
