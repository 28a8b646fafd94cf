SELECT id_marca, id_modelo, nome_modelo FROM dim_modelo
