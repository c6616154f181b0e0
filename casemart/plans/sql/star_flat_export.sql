SELECT id_notificacao, notified AS data_notificacao, registered AS data_cadastro, diagnosed AS data_diagnostico,
    closed AS data_encerramento, died AS data_obito,
    coalesce(COLUMNS(lambda name: NOT regexp_matches(
        name, '^(id|idade|fk|sk|nk|qtd|data|flg|ano)_|^(estado|versao|notified|registered|diagnosed|closed|died)$'
    )), 'NÃO INFORMADO'),
    idade_anos, COLUMNS('^qtd_')
FROM wide_facts
