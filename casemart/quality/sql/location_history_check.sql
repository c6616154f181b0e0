SELECT nk_localidade, fault, count(*) AS n_versions
FROM history_faults JOIN stored_versions USING (nk_localidade) GROUP BY ALL
