import datetime as dt

from oficina import schemas
from oficina.plans import refresh
from oficina.streaming.refresh import refresh_on_arrival_stream
from oficina.warehouse import Warehouse
from tests.fixtures import frames

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


EVENTS = [
    ("e1", "b", "raw/d/t/a.json", 1, at(1)),
    ("e2", "b", "raw/d/t/b.json", 1, at(29)),
    ("e3", "b", "raw/d/t/c.json", 1, at(59)),
    ("e4", "b", "raw/d/u/d.csv", 1, at(60)),
    ("e5", "b", "processed/d/t/a.json", 1, at(95)),
    ("e6", "b", None, 1, at(96)),
    ("e7", "b", "", 1, at(97)),
    ("e2", "b", "raw/d/t/b.json", 1, at(29)),
]


ORDER = ('{"id": %d, "equipamento_id": %d, "tecnico_id": 10, "tipo_manutencao": "Corretiva", "data_abertura": "2025-05-30",'
         ' "horas_parada": 1.0, "custo_pecas": 1.0, "custo_mao_obra": 1.0, "status": "Finalizada"}')


def test_attempts_of_failed_files_are_written_by_many_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(refresh, "ATTEMPTS_PER_TASK", 50)
    # made-up landing objects: each fails, so that all later triggers attempt it again
    files = [(f"raw/manutencao/ordens_servico/{k}.json", 4, at(3600 * k), bytearray(b"{bad")) for k in range(3)]
    triggers = [(f"w{m}", at(60 * m)) for m in range(0, 600, 2)]
    wh = Warehouse(spark, workdir)
    wh.seed_staging(frames(spark))
    refresh.run_triggers(spark.createDataFrame(files, schemas.LANDING_OBJECTS),
                         spark.createDataFrame(triggers, "window_id string, scheduled_at timestamp"), wh)
    log = wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS)
    assert log.count() == log.select("source_file", "run_ts").distinct().count() == 300 + 270 + 240
    assert len(log.inputFiles()) > 8
