WITH RECURSIVE spellings AS (
    SELECT municipio, bairro, count(*) AS n_rows FROM cleaned
    WHERE 'NÃO INFORMADO' NOT IN (municipio, bairro) GROUP BY ALL
),
shortened AS (
    SELECT municipio, bairro, i, bairro[:i - 1] || bairro[i + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(bairro))) AS i FROM spellings)
),
links (municipio, a, b) AS (
    SELECT municipio, x.bairro, y.bairro FROM shortened x JOIN shortened y USING (municipio, i, rest)
    UNION
    SELECT x.municipio, unnest([x.bairro, y.bairro]), unnest([y.bairro, x.bairro])
    FROM shortened x JOIN spellings y ON y.municipio = x.municipio AND y.bairro = x.rest
),
reach AS (
    SELECT municipio, bairro, bairro AS reached FROM spellings
    UNION
    SELECT municipio, bairro, b FROM reach JOIN links USING (municipio) WHERE a = reached
)
SELECT own.municipio, own.bairro, own.n_rows, first(other.bairro ORDER BY other.n_rows DESC, other.bairro) AS canonical,
    count(*) AS group_names, sum(other.n_rows)::BIGINT AS group_rows
FROM spellings own JOIN reach USING (municipio, bairro)
JOIN spellings other ON other.municipio = own.municipio AND other.bairro = reached
GROUP BY ALL
