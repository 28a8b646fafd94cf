SELECT tipo_despesa, count(*)::BIGINT AS qtd
FROM exp_mr GROUP BY tipo_despesa
ORDER BY qtd DESC, tipo_despesa ASC NULLS FIRST
LIMIT 20
