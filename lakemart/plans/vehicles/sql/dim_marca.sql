SELECT id_marca, nome_marca FROM dim_marca
