SELECT * FROM cleaned_regioes_metropolitanas
