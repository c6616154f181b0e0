SELECT repaired.* REPLACE (repaired.data_inicio::TEXT AS data_inicio, repaired.data_fim::TEXT AS data_fim),
    repaired <> original AS changed
FROM (FROM repaired_locations UNION ALL FROM stored_localidade WHERE sk_localidade = -1) repaired
JOIN stored_localidade original ON original.sk_localidade = repaired.sk_localidade
