SELECT src_order, idade_anos, faixa_etaria, if(idade_anos < ends[1], 'too_young', 'too_old') AS fault
FROM (
    SELECT *, [number::DOUBLE FOR number IN regexp_extract_all(faixa_etaria, '\d+')] AS ends
    FROM cleaned JOIN case_ages USING (src_order)
    WHERE idade_anos >= 0 AND regexp_full_match(faixa_etaria, '\d+ (A \d+ ANOS|ANOS OU MAIS)')
)
WHERE idade_anos < ends[1] OR idade_anos > ends[2]
