import datetime as dt

import pytest
from tests.fixtures import ORDENS, frames
from pyspark.sql import functions as F

from oficina import schemas
from oficina.plans import releases
from oficina.warehouse import Warehouse

D = dt.date
NEW_ORDER = (200, 3, 30, "Corretiva", "Alta", D(2025, 3, 1), None, 1.0, 5.0, 7.0, None, "Em Andamento")


def add_order(spark, wh):
    row = spark.createDataFrame([NEW_ORDER], schemas.ORDENS_SERVICO)
    wh.append_staging(row.withColumn("table_name", F.lit("ordens_servico")))


def totals(wh):
    return [tuple(r) for r in releases.release_totals(wh).orderBy("release").collect()]


def test_readers_change_to_all_marts_of_a_release_and_back(spark, workdir):
    wh = Warehouse(spark, workdir)
    assert totals(wh) == []
    wh.seed_staging(frames(spark))
    first = releases.publish_release(wh)
    orders = len({r[0] for r in ORDENS})
    # latest versions: 200 + 100 + 400 + 300 + 100
    assert totals(wh) == [(1, True, orders, orders, 1100.0, 1100.0)]
    assert releases.publish_release(wh) == first
    add_order(spark, wh)
    second = releases.publish_release(wh)
    assert totals(wh) == [(1, False, orders, orders, 1100.0, 1100.0),
                          (2, True, orders + 1, orders + 1, 1107.0, 1107.0)]
    releases.return_to_release(wh, first)
    assert [r[1] for r in totals(wh)] == [True, False, True]
    with pytest.raises(ValueError):
        releases.return_to_release(wh, second + 100)


def test_a_stop_before_publication_keeps_the_earlier_release(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    wh.seed_staging(frames(spark))
    releases.publish_release(wh)
    before = totals(wh)
    add_order(spark, wh)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_show", stop)  # every mart is written, none is shown
        with pytest.raises(KeyboardInterrupt):
            releases.publish_release(wh)
    assert totals(wh) == before
    releases.publish_release(wh)
    assert [r[:2] for r in totals(wh)] == [(1, False), (2, True)]
