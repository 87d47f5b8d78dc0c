SELECT id, nome FROM stazioni_api WHERE id IN (SELECT id_stazione FROM stazioni_lombardia)
