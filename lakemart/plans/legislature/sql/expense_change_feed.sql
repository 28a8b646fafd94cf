, documents AS (SELECT DISTINCT * FROM expenses WHERE id_deputado IS NOT NULL),
loads AS (
    SELECT *, lag(data_ingestao) OVER (PARTITION BY id_deputado, ano, mes ORDER BY data_ingestao) AS antes
    FROM (SELECT DISTINCT id_deputado, ano, mes, data_ingestao FROM documents)
),
now AS (SELECT d.*, antes FROM documents d JOIN loads USING (id_deputado, ano, mes, data_ingestao)),
before AS (
    SELECT d.*, l.data_ingestao AS carga
    FROM documents d JOIN loads l
      ON d.id_deputado = l.id_deputado AND d.ano = l.ano AND d.mes = l.mes AND d.data_ingestao = l.antes
)
SELECT coalesce(n.id_deputado, b.id_deputado) AS id_deputado, coalesce(n.ano, b.ano) AS ano, coalesce(n.mes, b.mes) AS mes,
       coalesce(n.data_ingestao, b.carga) AS carga, coalesce(n.cod_documento, b.cod_documento) AS cod_documento,
       CASE WHEN b.id_deputado IS NULL THEN 'incluido' WHEN n.id_deputado IS NULL THEN 'removido' ELSE 'alterado' END AS mudanca,
       b.valor_liquido AS valor_liquido_antes, n.valor_liquido
FROM now n FULL JOIN before b
  ON n.id_deputado = b.id_deputado AND n.ano = b.ano AND n.mes = b.mes AND n.data_ingestao = b.carga
 AND n.cod_documento = b.cod_documento
WHERE n.id_deputado IS NULL OR b.id_deputado IS NULL
   OR (n.tipo_despesa, n.tipo_documento, n.cod_tipo_documento, n.data_documento, n.num_documento, n.valor_documento,
       n.url_documento, n.nome_fornecedor, n.cnpj_cpf_fornecedor, n.valor_liquido, n.valor_glosa, n.num_ressarcimento,
       n.cod_lote, n.parcela)
      IS DISTINCT FROM
      (b.tipo_despesa, b.tipo_documento, b.cod_tipo_documento, b.data_documento, b.num_documento, b.valor_documento,
       b.url_documento, b.nome_fornecedor, b.cnpj_cpf_fornecedor, b.valor_liquido, b.valor_glosa, b.num_ressarcimento,
       b.cod_lote, b.parcela)
