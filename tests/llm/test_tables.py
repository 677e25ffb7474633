from collections import defaultdict

from pyspark.sql import functions as F

from fleetring.llm.tables import running_total


def test_running_totals_shuffle_the_rows_once(spark):
    rows = [(None if i % 3 == 0 else f"k{i % 3}", i, i % 5) for i in range(200)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = running_total(spark.createDataFrame(rows, "k string, i long, n long").withColumn("wide", F.lit("x")), "k", ["i"], F.col("n"), "before")
        plan = total._jdf.queryExecution().executedPlan().toString()
        found = defaultdict(list)
        for r in total.collect():
            found[r.k].append((r.before, r.before + r.n))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange of the rows, one of the sums of parts and two that order these.
    assert plan.count("Exchange hashpartitioning") <= 4
    assert sum(map(len, found.values())) == 200 and set(found) == {None, "k1", "k2"}
    for spans in found.values():
        spans.sort()
        assert spans[0][0] == 0 and all(one[1] == other[0] for one, other in zip(spans, spans[1:]))
