, named AS (
    SELECT *, nullif(upper(regexp_replace(strip_accents(nome_fornecedor), '[^A-Za-z0-9]', '', 'g')), '') AS bare,
           NOT coalesce(regexp_matches(cnpj_cpf_fornecedor, '\S'), false) AS missing
    FROM cleaned_despesas
),
known AS (
    SELECT bare, count(DISTINCT cnpj_cpf_fornecedor) AS n, min(cnpj_cpf_fornecedor) AS id
    FROM named WHERE NOT missing AND bare IS NOT NULL GROUP BY bare
)
SELECT cod_documento, nome_fornecedor, valor_liquido, coalesce(n, 0) AS candidatos, CASE WHEN n = 1 THEN id END AS cnpj_cpf
FROM named LEFT JOIN known USING (bare) WHERE missing
