, st AS (
    SELECT id, max(base_stat) FILTER (WHERE stat_name = 'attack') AS atk,
           max(base_stat) FILTER (WHERE stat_name = 'special-attack') AS spa
    FROM stat_rows GROUP BY id
)
SELECT n.nome_nature AS natureza, n.increased_stat AS stat_aumentado, n.decreased_stat AS stat_diminuido,
       (SELECT count(DISTINCT st.id) FROM st
        WHERE (n.increased_stat = 'attack' AND st.atk > st.spa)
           OR (n.increased_stat = 'special-attack' AND st.spa > st.atk))::BIGINT AS qtd_criaturas,
       CASE WHEN n.increased_stat = 'attack' AND n.decreased_stat = 'special-attack' THEN 'Atacante Físico'
            WHEN n.increased_stat = 'special-attack' AND n.decreased_stat = 'attack' THEN 'Atacante Especial'
            WHEN n.increased_stat = 'speed' THEN 'Speedster'
            WHEN n.increased_stat IN ('defense', 'special-defense') THEN 'Tank/Wall'
            ELSE 'Balanceado' END AS tipo_estrategia
FROM dim_nature n WHERE n.increased_stat IS NOT NULL
