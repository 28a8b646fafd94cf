WITH
cleaned_fipe AS (
    SELECT id_referencia, trim(mes_referencia, ' ') AS mes_referencia, id_marca, trim(nome_marca, ' ') AS nome_marca,
           id_modelo, trim(nome_modelo, ' ') AS nome_modelo, id_ano, trim(nome_ano, ' ') AS nome_ano,
           trim(valor, ' ') AS valor, trim(modelo_fipe, ' ') AS modelo_fipe, ano_modelo,
           trim(combustivel, ' ') AS combustivel, codigo_fipe, trim(mes_referencia_fipe, ' ') AS mes_referencia_fipe,
           dt_ingestao
    FROM vehicle_prices
    QUALIFY row_number() OVER (PARTITION BY id_referencia, id_modelo, id_ano ORDER BY dt_ingestao DESC) = 1
),
priced AS (
    SELECT *,
           CASE WHEN regexp_matches(valor, '^R\$ *([0-9]{1,3}(\.[0-9]{3})*|[0-9]+),[0-9]{2}$')
                THEN try_cast(replace(regexp_replace(regexp_replace(valor, '^R\$ *', ''), '\.', '', 'g'), ',', '.') AS DECIMAL(12,2))
           END AS preco
    FROM cleaned_fipe
),
brand_names AS (
    SELECT id_marca, nome_marca, count(*) AS c FROM cleaned_fipe WHERE nome_marca IS NOT NULL GROUP BY ALL
),
dim_marca AS (
    SELECT DISTINCT ON (id_marca) id_marca, nome_marca FROM (SELECT id_marca FROM cleaned_fipe GROUP BY 1) b
    LEFT JOIN (SELECT * FROM brand_names QUALIFY row_number() OVER (PARTITION BY id_marca ORDER BY c DESC, nome_marca) = 1) n
    USING (id_marca)
),
model_names AS (
    SELECT id_modelo, nome_modelo, count(*) AS c FROM cleaned_fipe WHERE nome_modelo IS NOT NULL GROUP BY ALL
),
dim_modelo AS (
    SELECT m.id_marca, m.id_modelo, n.nome_modelo
    FROM (SELECT id_modelo, max(id_marca) AS id_marca FROM cleaned_fipe GROUP BY 1) m
    LEFT JOIN (SELECT * FROM model_names QUALIFY row_number() OVER (PARTITION BY id_modelo ORDER BY c DESC, nome_modelo) = 1) n
    USING (id_modelo)
),
period_names AS (
    SELECT id_referencia, trim(mes_referencia, ' ') AS mes_referencia, count(*) AS c
    FROM vehicle_prices GROUP BY ALL
),
cleaned_referencias AS (
    SELECT id_referencia, mes_referencia, mes, ano_referencia,
           CASE WHEN mes IS NOT NULL THEN ano_referencia::VARCHAR || '_' || lpad(mes::VARCHAR, 2, '0') END AS ano_mes_referencia
    FROM (
        SELECT id_referencia, mes_referencia,
               CASE lower(split_part(mes_referencia, '/', 1))
                   WHEN 'janeiro' THEN 1 WHEN 'fevereiro' THEN 2 WHEN 'março' THEN 3 WHEN 'marco' THEN 3
                   WHEN 'abril' THEN 4 WHEN 'maio' THEN 5 WHEN 'junho' THEN 6 WHEN 'julho' THEN 7
                   WHEN 'agosto' THEN 8 WHEN 'setembro' THEN 9 WHEN 'outubro' THEN 10 WHEN 'novembro' THEN 11
                   WHEN 'dezembro' THEN 12 END AS mes,
               CASE WHEN strpos(mes_referencia, '/') > 0 AND regexp_matches(split_part(mes_referencia, '/', -1), '^[0-9]+$')
                    THEN split_part(mes_referencia, '/', -1)::INTEGER END AS ano_referencia
        FROM (SELECT id_referencia, mes_referencia FROM period_names
              QUALIFY row_number() OVER (PARTITION BY id_referencia ORDER BY (mes_referencia IS NULL), c DESC, mes_referencia) = 1)
    )
)
