WITH
exp_newest AS (
    SELECT id_deputado, ano, mes, max(data_ingestao) AS newest
    FROM expenses WHERE id_deputado IS NOT NULL GROUP BY id_deputado, ano, mes
),
exp_mr AS (
    SELECT DISTINCT e.*
    FROM expenses e JOIN exp_newest n
      ON e.id_deputado = n.id_deputado AND e.ano = n.ano AND e.mes = n.mes AND e.data_ingestao = n.newest
),
cleaned_despesas AS (
    SELECT id_deputado, ano, mes, trim(tipo_despesa, ' ') AS tipo_despesa, cod_documento,
           trim(tipo_documento, ' ') AS tipo_documento, cod_tipo_documento,
           CASE WHEN regexp_matches(substr(data_documento, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN try_cast(substr(data_documento, 1, 10) AS DATE) END AS data_documento,
           trim(num_documento, ' ') AS num_documento,
           valor_documento::VARCHAR::DECIMAL(15,2) AS valor_documento, url_documento,
           trim(nome_fornecedor, ' ') AS nome_fornecedor, trim(cnpj_cpf_fornecedor, ' ') AS cnpj_cpf_fornecedor,
           valor_liquido::VARCHAR::DECIMAL(15,2) AS valor_liquido,
           valor_glosa::VARCHAR::DECIMAL(15,2) AS valor_glosa, num_ressarcimento, cod_lote, parcela
    FROM exp_mr
    WHERE id_deputado IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL AND valor_documento > 0
),
cleaned_deputados AS (
    SELECT id, uri, trim(nome, ' ') AS nome, upper(trim(sigla_partido, ' ')) AS sigla_partido, uri_partido,
           upper(trim(sigla_uf, ' ')) AS sigla_uf, id_legislatura, url_foto, lower(trim(email, ' ')) AS email,
           data_ingestao
    FROM deputies WHERE id IS NOT NULL AND nome IS NOT NULL
),
dim_deputado AS (
    SELECT id, nome, sigla_partido, sigla_uf, id_legislatura, url_foto, email
    FROM cleaned_deputados
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_ingestao DESC) = 1
),
dim_partido AS (
    SELECT DISTINCT ON (id) id, upper(trim(sigla, ' ')) AS sigla, trim(nome, ' ') AS nome, uri, status
    FROM parties WHERE id IS NOT NULL AND sigla IS NOT NULL
),
cleaned_votacoes AS (
    SELECT DISTINCT ON (id) id,
           CASE WHEN regexp_matches(data, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(data AS DATE) END AS data,
           CASE WHEN regexp_matches(data_hora_registro, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
                THEN try_cast(replace(data_hora_registro, 'T', ' ') AS TIMESTAMP) END AS data_hora_registro,
           upper(trim(sigla_orgao, ' ')) AS sigla_orgao, id_orgao, uri_orgao, uri_evento, proposicao_cod_tipo,
           proposicao_numero, proposicao_ano, uri_proposicao_votada, try_cast(aprovacao AS INTEGER) AS aprovacao,
           trim(objeto_votacao, ' ') AS objeto_votacao
    FROM (SELECT * REPLACE (trim(id, ' ') AS id) FROM votes)
    WHERE id IS NOT NULL AND data IS NOT NULL
),
deputy_states AS (
    SELECT DISTINCT id, data_ingestao, trim(nome, E' \t') AS nome, upper(trim(sigla_partido, E' \t')) AS sigla_partido,
           upper(trim(sigla_uf, E' \t')) AS sigla_uf
    FROM deputies WHERE id IS NOT NULL AND nome IS NOT NULL
),
deputy_changes AS (
    SELECT *, coalesce((nome, sigla_partido, sigla_uf) IS DISTINCT FROM lag((nome, sigla_partido, sigla_uf)) OVER w, true) AS mudou
    FROM deputy_states WINDOW w AS (PARTITION BY id ORDER BY data_ingestao)
),
deputy_periods AS (
    SELECT id, (row_number() OVER w)::INT AS versao, nome, sigla_partido, sigla_uf, data_ingestao AS valido_de,
           lead(data_ingestao) OVER w AS valido_ate, lead(data_ingestao) OVER w IS NULL AS atual, mudou
    FROM deputy_changes WHERE mudou WINDOW w AS (PARTITION BY id ORDER BY data_ingestao)
)
