SELECT id_notificacao, notified AS notified_on, fk_localidade,
    v.sk_localidade AS as_of_key, v.regional_saude AS as_of_region
FROM dated_facts f
LEFT JOIN stored_localidade v ON v.nk_localidade = f.nk_localidade AND notified BETWEEN v.data_inicio AND v.data_fim
WHERE fk_localidade <> -1 AND notified NOT BETWEEN f.data_inicio AND f.data_fim
QUALIFY row_number() OVER (PARTITION BY id_notificacao ORDER BY v.sk_localidade DESC) = 1
