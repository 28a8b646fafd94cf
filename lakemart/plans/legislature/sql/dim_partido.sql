SELECT id, sigla, nome, uri, status FROM dim_partido
