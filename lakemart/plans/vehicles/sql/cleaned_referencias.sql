SELECT id_referencia, mes_referencia, mes::INTEGER AS mes, ano_referencia::INTEGER AS ano_referencia, ano_mes_referencia
FROM cleaned_referencias
