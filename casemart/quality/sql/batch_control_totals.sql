WITH batches AS (
    SELECT batch_size, (place - 1) // batch_size + 1 AS batch_no,
        min(src_order) AS first_src_order, max(src_order) AS last_src_order, count(*) AS n_rows,
        sum(qtd_confirmados)::BIGINT AS confirmed, sum(qtd_obitos)::BIGINT AS deaths,
        sum(qtd_obitos_outros)::BIGINT AS other_deaths, sum(qtd_curados)::BIGINT AS recovered
    FROM (
        SELECT *, row_number() OVER (ORDER BY src_order) AS place, unnest([500000, 1000]) AS batch_size
        FROM case_measures
    )
    GROUP BY ALL
)
SELECT *, (sum(n_rows) OVER so_far)::BIGINT AS running_rows,
    (sum(COLUMNS('^(confirmed|deaths|other_deaths|recovered)$')) OVER so_far)::BIGINT AS "running_\1"
FROM batches
WINDOW so_far AS (PARTITION BY batch_size ORDER BY batch_no)
