SELECT DISTINCT * FROM instrumentos_clientes
