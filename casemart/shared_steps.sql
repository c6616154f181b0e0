-- Steps that many of the DuckDB statements share. A statement pays only for those that it names.
WITH

-- The extract: cleaned, with its days, regions and natural keys.
cleaned AS (
    SELECT src_order, coalesce(nullif(upper(regexp_replace(
        COLUMNS(* EXCLUDE (src_order)), '^[\x09-\x0D\x1C-\x20\x85\xA0]+|[\x09-\x0D\x1C-\x20\x85\xA0]+$', '', 'g'
    )), ''), 'NÃO INFORMADO')
    FROM notifications
),
cleaned_dates AS (
    UNPIVOT (SELECT src_order, COLUMNS('^data_') FROM cleaned) ON COLUMNS('^data_') INTO NAME role VALUE written
),
read_dates AS (
    SELECT *, CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d{4}/\d\d?/\d\d?')
            THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d'])
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, ['%m/%d/%Y', '%d/%m/%Y'])
    END::DATE AS day
    FROM cleaned_dates
),
case_days AS (
    SELECT src_order,
        max(day) FILTER (role = 'data_notificacao') AS notified,
        max(day) FILTER (role = 'data_cadastro') AS registered,
        max(day) FILTER (role = 'data_diagnostico') AS diagnosed,
        max(day) FILTER (role = 'data_encerramento') AS closed,
        max(day) FILTER (role = 'data_obito') AS died
    FROM read_dates GROUP BY src_order
),
case_date_keys AS (
    SELECT src_order,
        coalesce(strftime(notified, '%Y%m%d')::INT, -1) AS fk_tempo_notificacao,
        coalesce(strftime(registered, '%Y%m%d')::INT, -1) AS fk_tempo_cadastro,
        coalesce(strftime(diagnosed, '%Y%m%d')::INT, -1) AS fk_tempo_diagnostico,
        coalesce(strftime(closed, '%Y%m%d')::INT, -1) AS fk_tempo_encerramento,
        coalesce(strftime(died, '%Y%m%d')::INT, -1) AS fk_tempo_obito
    FROM case_days
),
case_ages AS (
    SELECT src_order, CASE
        WHEN regexp_matches(age, 'mes|dia') AND NOT contains(age, 'ano') THEN 0
        ELSE coalesce(try_cast(regexp_extract(age, '(\d+)[\x09-\x0D\x1C-\x20\x85\xA0]*ano', 1) AS INT), -1)
    END AS idade_anos
    FROM (SELECT src_order, lower(idade_na_data_notificacao) AS age FROM notifications)
),
case_measures AS (
    SELECT src_order, 1 AS qtd_notificacao,
        (classificacao = 'CONFIRMADOS')::INT AS qtd_confirmados,
        (evolucao = 'ÓBITO PELO COVID-19')::INT AS qtd_obitos,
        (evolucao = 'ÓBITO POR OUTRAS CAUSAS')::INT AS qtd_obitos_outros,
        (evolucao = 'CURA')::INT AS qtd_curados
    FROM cleaned
),
case_regions AS (
    SELECT src_order, municipio, CASE
        WHEN municipio <> 'ANCHIETA' THEN coalesce(regional_saude, 'OUTRAS REGIONAIS')
        WHEN data_notificacao >= '2021-01-01' THEN 'METROPOLITANA'
        ELSE 'SUL'
    END AS regional_saude
    FROM cleaned LEFT JOIN health_regions USING (municipio)
),
case_natural_keys AS (
    SELECT src_order,
        concat_ws('|', municipio, bairro) AS nk_localidade,
        concat_ws('|', faixa_etaria, sexo, raca_cor, escolaridade, gestante, profissional_saude, possui_deficiencia,
            morador_de_rua) AS nk_paciente,
        concat_ws('|', resultado_rt_pcr, resultado_teste_rapido, resultado_sorologia, resultado_sorologia_igg,
            tipo_teste_rapido) AS nk_exame,
        concat_ws('|', classificacao, evolucao, criterio_confirmacao, status_notificacao) AS nk_classificacao_evolucao,
        concat_ws('|', febre, dificuldade_respiratoria, tosse, coriza, dor_garganta, diarreia, cefaleia,
            comorbidade_pulmao, comorbidade_cardio, comorbidade_renal, comorbidade_diabetes, comorbidade_tabagismo,
            comorbidade_obesidade, ficou_internado, viagem_brasil, viagem_internacional) AS nk_clinico
    FROM (SELECT src_order, regexp_replace(COLUMNS(* EXCLUDE (src_order)), '([\\|])', '\\\1', 'g') FROM cleaned)
),

-- Dimension members: those of the extract, those stored, and the keys that a load gives them.
case_members AS (
    SELECT src_order, replace(key_column, 'nk_', 'dim_') AS dimension, natural_key,
        if(key_column = 'nk_localidade', regional_saude, '') AS region
    FROM (UNPIVOT case_natural_keys ON COLUMNS('^nk_') INTO NAME key_column VALUE natural_key)
    JOIN case_regions USING (src_order)
),
stored_members (dimension, member_key, natural_key, region) AS (
    SELECT 'dim_localidade', sk_localidade, nk_localidade, regional_saude FROM stored_localidade
    UNION ALL SELECT 'dim_paciente', sk_paciente, nk_paciente, '' FROM stored_paciente
    UNION ALL SELECT 'dim_exame', sk_exame, nk_exame, '' FROM stored_exame
    UNION ALL SELECT 'dim_classificacao_evolucao', sk_classificacao_evolucao, nk_classificacao_evolucao, ''
        FROM stored_classificacao
    UNION ALL SELECT 'dim_clinico', sk_clinico, nk_clinico, '' FROM stored_clinico
),
stored_sizes AS (
    SELECT dimension, count(member_key) AS stored_rows, greatest(max(member_key), -1) + 1 AS next_key
    FROM unnest(['dim_localidade', 'dim_paciente', 'dim_exame', 'dim_classificacao_evolucao', 'dim_clinico'])
        AS names (dimension)
    LEFT JOIN stored_members USING (dimension) GROUP BY dimension
),
extract_members AS (
    SELECT dimension, natural_key, region, first_seen, n_rows, member_key IS NULL AS is_new,
        row_number() OVER (PARTITION BY dimension ORDER BY first_seen) - 1 AS fresh_key,
        coalesce(member_key, next_key - 1 + row_number() OVER (
            PARTITION BY dimension, member_key IS NULL ORDER BY first_seen
        )) AS merged_key
    FROM (SELECT dimension, natural_key, region, min(src_order) AS first_seen, count(*) AS n_rows
          FROM case_members GROUP BY ALL)
    LEFT JOIN stored_members USING (dimension, natural_key, region)
    JOIN stored_sizes USING (dimension)
),
case_keys AS (
    SELECT src_order, warehouse,
        max(member_key) FILTER (dimension = 'dim_localidade') AS fk_localidade,
        max(member_key) FILTER (dimension = 'dim_paciente') AS fk_paciente,
        max(member_key) FILTER (dimension = 'dim_exame') AS fk_exame,
        max(member_key) FILTER (dimension = 'dim_classificacao_evolucao') AS fk_classificacao_evolucao,
        max(member_key) FILTER (dimension = 'dim_clinico') AS fk_clinico
    FROM (
        SELECT src_order, dimension, unnest(['empty', 'stored', 'unchanged']) AS warehouse,
            unnest([fresh_key, merged_key, if(is_new, -1, merged_key)]) AS member_key
        FROM case_members JOIN extract_members USING (dimension, natural_key, region)
    ) GROUP BY ALL
),
loaded_facts AS (
    SELECT row_number() OVER (PARTITION BY warehouse ORDER BY src_order) AS id_notificacao, * EXCLUDE (src_order)
    FROM case_date_keys JOIN case_keys USING (src_order)
    JOIN case_ages USING (src_order) JOIN case_measures USING (src_order)
),
extract_places AS (
    SELECT fresh_key, merged_key, is_new, municipio, bairro, region AS regional_saude, 'ES' AS estado,
        natural_key AS nk_localidade
    FROM extract_members JOIN cleaned ON src_order = first_seen WHERE dimension = 'dim_localidade'
),
repaired_locations AS (
    SELECT * EXCLUDE (n, is_last) REPLACE (
        if(n = 1, DATE '2020-01-01', DATE '2021-01-01') AS data_inicio,
        if(is_last, DATE '9999-12-31', DATE '2020-12-31') AS data_fim, n::INT AS versao, is_last AS flg_atual)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nk_localidade
            ORDER BY municipio = 'ANCHIETA' AND regional_saude = 'METROPOLITANA', sk_localidade
        ) AS n, n = count(*) OVER (PARTITION BY nk_localidade) AS is_last
        FROM stored_localidade WHERE sk_localidade <> -1
    )
),
stored_versions AS (FROM stored_localidade WHERE sk_localidade <> -1),
history_faults (nk_localidade, fault) AS (
    SELECT nk_localidade, 'current' FROM stored_versions GROUP BY ALL HAVING count(*) FILTER (flg_atual) <> 1
    UNION
    SELECT nk_localidade, 'numbering' FROM stored_versions GROUP BY ALL
    HAVING list(versao ORDER BY versao) <> generate_series(1, count(*))
    UNION
    SELECT nk_localidade, 'overlap' FROM stored_versions a JOIN stored_versions b USING (nk_localidade)
    WHERE a.sk_localidade < b.sk_localidade AND greatest(a.data_inicio, b.data_inicio) <= least(a.data_fim, b.data_fim)
    UNION
    SELECT nk_localidade, 'inverted' FROM stored_versions a JOIN stored_versions b USING (nk_localidade)
    WHERE a.municipio = 'ANCHIETA' AND a.regional_saude = 'SUL' AND b.regional_saude = 'METROPOLITANA'
        AND a.data_inicio > b.data_inicio
),

-- The stored star.
calendar AS (
    SELECT strftime(d, '%Y%m%d')::INT AS sk_tempo, d::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (d)
),
wide_facts AS (
    SELECT f.*, l.*, p.*, e.*, c.*, k.*,
        t1.day AS notified, t2.day AS registered, t3.day AS diagnosed, t4.day AS closed, t5.day AS died,
        strftime(t1.day, '%Y-%m') AS ano_mes
    FROM stored_fato f
    LEFT JOIN stored_localidade l ON fk_localidade = sk_localidade
    LEFT JOIN stored_paciente p ON fk_paciente = sk_paciente
    LEFT JOIN stored_exame e ON fk_exame = sk_exame
    LEFT JOIN stored_classificacao c ON fk_classificacao_evolucao = sk_classificacao_evolucao
    LEFT JOIN stored_clinico k ON fk_clinico = sk_clinico
    LEFT JOIN calendar t1 ON fk_tempo_notificacao = t1.sk_tempo
    LEFT JOIN calendar t2 ON fk_tempo_cadastro = t2.sk_tempo
    LEFT JOIN calendar t3 ON fk_tempo_diagnostico = t3.sk_tempo
    LEFT JOIN calendar t4 ON fk_tempo_encerramento = t4.sk_tempo
    LEFT JOIN calendar t5 ON fk_tempo_obito = t5.sk_tempo
),
located_facts AS (FROM wide_facts WHERE sk_localidade IS NOT NULL),
dated_facts AS (FROM located_facts WHERE notified IS NOT NULL),
filters (municipality_filter) AS (VALUES (''), ('SERRA'), ('NOWHERE')),
filtered_facts AS (FROM filters JOIN located_facts ON municipality_filter IN ('', municipio)),

-- Dashboard cells for the whole state (scope '') and for each municipality, from the star and from the raw extract.
raw_rows AS (SELECT coalesce(COLUMNS(* EXCLUDE (src_order)), 'Não Informado') FROM notifications),
scoped_rows AS (
    SELECT 'star' AS source, 'NÃO INFORMADO' AS unknown, unnest(['', municipio]) AS scope, * FROM located_facts
    UNION ALL BY NAME
    SELECT 'raw' AS source, 'Não Informado' AS unknown,
        unnest(list_distinct(['', upper(municipio)])) AS scope, *,
        if(data_notificacao <> 'Não Informado', data_notificacao[:7], NULL) AS ano_mes,
        (upper(classificacao) = 'CONFIRMADOS')::INT AS qtd_confirmados,
        (upper(evolucao) = 'ÓBITO PELO COVID-19')::INT AS qtd_obitos,
        (upper(evolucao) = 'CURA')::INT AS qtd_curados
    FROM raw_rows
),
scopes (source, scope) AS (
    SELECT source, scope FROM scoped_rows
    UNION VALUES ('star', ''), ('star', 'SERRA'), ('raw', ''), ('raw', 'SERRA')
),
shown_municipalities AS (
    SELECT source, scope, municipio FROM scoped_rows WHERE scope <> '' OR municipio <> unknown
    GROUP BY source, scope, municipio
    QUALIFY scope <> '' OR row_number() OVER (PARTITION BY source, scope ORDER BY count(*) DESC, municipio) <= 5
),
cells (source, scope, panel, row_label, col_label, value) AS (
    SELECT source, scope, 'kpi', unnest(['total', 'confirmed', 'deaths', 'recovered', 'fatality_pct']), '',
        coalesce(unnest([count(municipio), sum(qtd_confirmados), sum(qtd_obitos), sum(qtd_curados),
            sum(qtd_obitos) / nullif(sum(qtd_confirmados), 0) * 100]), 0)::DOUBLE
    FROM scopes LEFT JOIN scoped_rows USING (source, scope) GROUP BY source, scope
    UNION ALL
    SELECT source, scope, 'comorbidity',
        unnest([if(source = 'raw', 'Pulmao', 'Pulmão'), 'Cardio', 'Renal', 'Diabetes', 'Tabagismo', 'Obesidade']), '',
        coalesce(unnest([pulmao, cardio, renal, diabetes, tabagismo, obesidade]), 0)
    FROM (
        SELECT source, scope, count_if(upper(COLUMNS('^comorbidade_(.*)')) = 'SIM') AS "\1"
        FROM scopes LEFT JOIN scoped_rows USING (source, scope) GROUP BY source, scope
    )
    UNION ALL
    SELECT source, scope, 'month', ano_mes, '', count(*) FROM scoped_rows WHERE ano_mes IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'pyramid', faixa_etaria, sexo, count(*) FROM scoped_rows
    WHERE upper(evolucao) = 'ÓBITO PELO COVID-19' AND upper(sexo) IN ('M', 'F') GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'outcome', municipio, evolucao, count(*)
    FROM scoped_rows JOIN shown_municipalities USING (source, scope, municipio) WHERE evolucao IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'race', raca_cor, sexo, count(*) FROM scoped_rows WHERE sexo IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'rapid_test', tipo_teste_rapido, resultado_teste_rapido, count(*) FROM scoped_rows
    WHERE tipo_teste_rapido <> unknown GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'hospital', faixa_etaria, '', count_if(upper(ficou_internado) = 'SIM') / count(*) * 100
    FROM scoped_rows WHERE ficou_internado <> unknown AND faixa_etaria IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, scope, 'worker', profissional_saude, '', count(*) FROM scoped_rows
    WHERE profissional_saude IS NOT NULL GROUP BY ALL
),

-- Delivered files. `fields` is null for an empty or broken line.
decoded_lines AS (
    SELECT file_id, line_no, coalesce(array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''
    ), '') AS line_text
    FROM csv_lines
),
split_lines AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";][^;]*)?;)*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] END AS fields
    FROM decoded_lines
),
required_names AS (
    SELECT column_name, CASE column_name
        WHEN 'resultado_rt_pcr' THEN 'ResultadoRT_PCR'
        WHEN 'resultado_sorologia_igg' THEN 'ResultadoSorologia_IGG'
        ELSE array_to_string([upper(word[1]) || word[2:] FOR word IN split(column_name, '_')], '')
    END AS header_name
    FROM (DESCRIBE SELECT * EXCLUDE (src_order) FROM notifications)
),
file_headers AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing
    FROM (
        SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
            (SELECT list(header_name) FROM required_names) AS required
        FROM split_lines GROUP BY file_id
    )
)
