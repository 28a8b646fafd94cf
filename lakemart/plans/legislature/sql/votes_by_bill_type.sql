, g AS (
    SELECT trim(proposicao_cod_tipo, ' ') AS tipo_proposicao, trim(proposicao_ano, ' ') AS ano_proposicao,
           count(*) AS n, count(*) FILTER (WHERE aprovacao = 1) AS ap, count(*) FILTER (WHERE aprovacao = 0) AS rj,
           count(*) FILTER (WHERE aprovacao IS NULL) AS sr
    FROM cleaned_votacoes GROUP BY 1, 2
)
SELECT tipo_proposicao, ano_proposicao, n::BIGINT AS qtd_votacoes, ap::BIGINT AS aprovadas, rj::BIGINT AS rejeitadas,
       sr::BIGINT AS sem_resultado,
       CASE WHEN ap + rj > 0 THEN ((2 * ap * 10000 + (ap + rj)) // (2 * (ap + rj)))::DECIMAL(38,0) * 0.01 END AS taxa_aprovacao_pct
FROM g
