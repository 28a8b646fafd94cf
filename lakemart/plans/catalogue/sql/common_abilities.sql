, h AS (
    SELECT DISTINCT a.nome_ability AS habilidade, c.id_criatura, c.nome_criatura
    FROM bridge b JOIN dim_creature c ON b.id_criatura = c.id_criatura JOIN dim_ability a ON b.id_ability = a.id_ability
    WHERE NOT b.eh_habilidade_oculta
)
SELECT habilidade, count(*)::BIGINT AS qtd, list_sort(list(nome_criatura)) AS lista
FROM h GROUP BY habilidade HAVING count(*) >= 10
