"""A small hand-made maintenance dataset with known mart values.

It holds an older equipment version that must lose, a replayed technician that must not fan out
the join, an order whose open version loses to its closed one, a re-dated order, an order with
orphan keys, and equipment and a technician without orders.
"""

import datetime as dt

from oficina import schemas

D = dt.date

EQUIPAMENTOS = [
    (1, "EQ-1", "Caldeira", "Utilidades", "Alfa", D(2018, 1, 10), "B"),
    (1, "EQ-1", "Caldeira", "Produção", "Alfa", D(2020, 6, 1), "A"),
    (2, "EQ-2", "Chillers", "Logística", "Beta", D(2019, 3, 5), "C"),
    (3, "EQ-3", "Transformador", "Produção", "Gama", D(2021, 9, 9), "A"),
]

TECNICOS = [
    (10, "Tec A", "Mecânica", "0011", "a@example.org", "Senior"),
    (10, "Tec A", "Mecânica", "0011", "a@example.org", "Senior"),
    (20, "Tec B", "Elétrica", "0022", "b@example.org", "Junior"),
    (30, "Tec C", "Automação", "0033", "c@example.org", "Pleno"),
]

ORDENS = [
    (100, 1, 10, "Corretiva", "Alta", D(2025, 1, 5), None, 2.0, 50.0, 100.0, None, "Em Andamento"),
    (100, 1, 10, "Corretiva", "Alta", D(2025, 1, 5), D(2025, 1, 7), 4.0, 100.0, 200.0, "troca",
     "Finalizada"),
    (101, 1, 20, "Preventiva", "Baixa", D(2025, 1, 31), D(2025, 2, 1), 8.0, 0.0, 100.0, None,
     "Finalizada"),
    (102, 1, 10, "Corretiva", "Emergencial", D(2025, 1, 20), None, 12.0, 300.0, 400.0, None,
     "Cancelada"),
    (103, 2, 20, "Preditiva", "Média", D(2025, 1, 15), D(2025, 1, 16), 1.0, 10.0, 100.0, None,
     "Finalizada"),
    (103, 2, 20, "Preditiva", "Média", D(2025, 2, 1), None, 6.0, 500.0, 300.0, None,
     "Aguardando Peças"),
    (104, 9, 99, "Corretiva", "Alta", D(2024, 12, 31), D(2025, 1, 2), 10.0, 200.0, 100.0, None,
     "Finalizada"),
]

TIPOS = [("C", "Corretiva"), ("C", "Corretiva"), ("P", "Preventiva"), ("D", "Preditiva")]


def frames(spark):
    return {
        "ordens_servico": spark.createDataFrame(ORDENS, schemas.ORDENS_SERVICO),
        "equipamentos": spark.createDataFrame(EQUIPAMENTOS, schemas.EQUIPAMENTOS),
        "tecnicos": spark.createDataFrame(TECNICOS, schemas.TECNICOS),
        "tipo_manutencao": spark.createDataFrame(TIPOS, schemas.TIPO_MANUTENCAO),
    }
