"""The store of visit facts equals a full build, however its records are delivered."""

from compare import canon
from pyspark.sql import functions as F

from codeweave.operators import fact_store as fs
from codeweave.operators import facts as fx
from codeweave.sources.tables import read_table


def test_deliveries_in_any_order(spark, odd, tmp_path):
    visits = read_table(spark, odd, "urgencias_raw")
    expected = canon(fx.fact_visits(visits).select(*fx.DIMENSIONS, "valor").collect())
    part = F.pmod(F.xxhash64("registro_id"), F.lit(3))
    for order in ((0, 1, 2), (2, 0, 1, 2)):
        root = str(tmp_path / "-".join(map(str, order)))
        for i in order:
            changed = fs.add_delivery(spark, root, visits.where(part == i))
        assert canon(fs.stored_facts(spark, root).collect()) == expected
    assert changed.isEmpty()  # the last delivery came for the second time
