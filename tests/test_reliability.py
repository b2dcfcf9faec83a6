import datetime as dt

import pytest

from oficina import schemas
from oficina.plans import reliability

D = dt.date


def order(i, machine, opened, closed=None, hours=1.0, technician=10, kind="Corretiva",
          status="Finalizada", priority="Alta"):
    return (i, machine, technician, kind, priority, opened, closed, hours, 1.0, 1.0, None, status)


def machine(i, sector, installed=None):
    return (i, f"EQ-{i}", "Caldeira", sector, "Alfa", installed, "A")


def test_overlapping_stops_count_once_and_split_at_the_month(spark):
    orders = [order(1, 1, D(2025, 1, 30), hours=72.0), order(2, 1, D(2025, 1, 30), hours=5.0),
              order(3, 1, D(2025, 1, 31), hours=12.0), order(4, 2, D(2025, 2, 1), hours=1e9),
              order(5, 9, D(2025, 2, 1), hours=5.0), order(6, 1, D(2025, 2, 10), hours=None),
              order(7, 1, D(2025, 2, 11), hours=-3.0), order(8, 1, None, hours=9.0)]
    machines = [machine(1, "S"), machine(2, "S", D(2025, 2, 27)), machine(None, "S"),
                machine(3, None, D(2025, 3, 1))]
    out = {r["ano_mes"]: r for r in reliability.availability_by_sector_month(
        spark.createDataFrame(orders, schemas.ORDENS_SERVICO),
        spark.createDataFrame(machines, schemas.EQUIPAMENTOS)).collect()}
    jan, feb = out[D(2025, 1, 1)], out[D(2025, 2, 1)]
    assert len(out) == 2
    assert (jan["maquinas"], jan["horas_servico"], jan["horas_paradas"]) == (1, 31 * 24, 48)
    assert (feb["maquinas"], feb["horas_servico"], feb["horas_paradas"]) == (2, 30 * 24, 24 + 48)
    assert feb["disponibilidade"] == pytest.approx(1 - 72 / 720)


def test_backlog_counts_an_order_at_each_month_end_it_is_open(spark):
    rows = [(D(2025, 1, 10), D(2025, 3, 5), "Finalizada"), (D(2025, 1, 31), None, None),
            (D(2025, 1, 31), None, "Cancelada"), (D(2025, 3, 2), D(2025, 3, 1), "Finalizada"),
            (None, None, "Em Andamento")]
    enriched = spark.createDataFrame(
        [("S", "Alta", *r) for r in rows],
        "setor string, prioridade string, data_abertura date, data_conclusao date, status string")
    out = {r["ano_mes"].month: (r["os_abertas"], r["idade_media_dias"])
           for r in reliability.backlog_by_month_end(enriched).collect()}
    assert out == {1: (2, 10.5), 2: (2, 38.5), 3: (1, 59.0)}


def test_a_repair_is_repeated_by_another_failure_only(spark):
    rows = [order(1, 1, D(2025, 1, 1), D(2025, 1, 2)), order(2, 1, D(2025, 2, 1), D(2025, 2, 1), technician=20),
            order(3, 1, D(2025, 1, 2), status="Cancelada"),
            # Concluded before it was opened: its own opening is not another failure.
            order(4, 2, D(2025, 1, 9), D(2025, 1, 5), technician=None),
            order(5, None, D(2025, 1, 9), D(2025, 1, 9), technician=30)]
    out = {r["tecnico_id"]: tuple(r)[1:] for r in reliability.repeat_failures_by_technician(
        spark.createDataFrame(rows, schemas.ORDENS_SERVICO)).collect()}
    assert out == {10: (1, 1, 1.0, 30.0), 20: (1, 0, 0.0, None), None: (1, 0, 0.0, None)}


def test_machines_without_a_failure_count_until_they_leave_observation(spark):
    def plan(i, machine, closed, **more):
        return order(i, machine, D(2025, 1, 1), closed, kind="Preventiva", **more)
    rows = [plan(1, 1, D(2025, 1, 2)), order(2, 1, D(2025, 1, 12), status="Em Andamento"),
            plan(3, 2, D(2025, 1, 2)), order(4, 2, D(2025, 1, 7), kind="Preditiva", status="Cancelada"),
            plan(5, 3, D(2025, 1, 2)),
            # the last day of all, on which observation ends: a failure of its own machine only
            plan(6, 4, D(2025, 1, 2)), order(7, 4, D(2025, 1, 31), D(2025, 1, 31)),
            # no services: closed before it was opened, not finished, no machine
            plan(8, 4, D(2024, 12, 31)), plan(9, 4, D(2025, 1, 3), status="Cancelada"), plan(10, None, D(2025, 1, 3))]
    out = sorted(tuple(r) for r in reliability.survival_after_service(
        spark.createDataFrame(rows, schemas.ORDENS_SERVICO)).collect())
    assert out == [("Preventiva", 10, 3, 1, pytest.approx(2 / 3)), ("Preventiva", 29, 2, 1, pytest.approx(1 / 3))]


def test_no_orders(spark):
    empty = spark.createDataFrame([], schemas.ORDENS_SERVICO)
    machines = spark.createDataFrame([machine(1, "S")], schemas.EQUIPAMENTOS)
    assert reliability.availability_by_sector_month(empty, machines).count() == 0
    assert reliability.repeat_failures_by_technician(empty).count() == 0
    assert reliability.survival_after_service(empty).count() == 0
