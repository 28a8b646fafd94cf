, s AS (
    SELECT tipo_despesa, coalesce(cnpj_cpf_fornecedor, '') AS fornecedor, sum(valor_liquido) AS v
    FROM cleaned_despesas
    WHERE data_documento >= DATE '2024-01-01' AND data_documento < DATE '2025-01-01' AND tipo_despesa IS NOT NULL
    GROUP BY 1, 2
),
t AS (SELECT *, v::DOUBLE / nullif(sum(v) OVER (PARTITION BY tipo_despesa), 0)::DOUBLE AS share FROM s)
SELECT tipo_despesa, count(*)::BIGINT AS qtd_fornecedores, sum(v)::DECIMAL(25,2) AS total_gasto,
       round(max(share) * 100, 2) AS maior_participacao_pct, round(sum(share * share), 4) AS indice_herfindahl
FROM t GROUP BY tipo_despesa
