"""Plan shape of the flagship: built-in operators only, one scan of the event
table whose shuffle all branches reuse, and no cartesian product."""

from orderpulse.plans.leaderboards import product_leaderboards


def final_plan(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_plan(spark, sf001):
    df = product_leaderboards(spark, sf001)
    df.collect()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in optimized and "BatchEvalPython" not in optimized
    plan = final_plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("FileScan parquet") == 1, "the event table is read once"
    assert "ReusedExchange" in plan
    assert "PushedFilters: [In(key, [customer,inventory,order,payment,shipment])" in plan


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def unbounded_single_partition(plan):
    """Single-partition exchanges that move raw rows.  One above a partial
    global aggregate carries one row per task and is allowed."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


def test_checkout_decisions_read_the_choices_once(spark, data_root):
    from orderpulse.plans import checkout

    plan = final_plan(checkout.derive_order_status(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1, "only the choices are read, and only once"


def test_order_items_are_not_moved_by_customer(spark, data_root, capsys):
    """Only order ids and customers are shuffled by customer; the items and documents stay by order."""
    import re

    from pyspark.sql import functions as F
    from orderpulse.plans import checkout

    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        checkout.order_documents(spark, f"{data_root}/sf0.001").select(F.struct("*")).explain("formatted")
    finally:
        spark.conf.set(name, usual)
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(customer_id#\d+L?, \d+\)", capsys.readouterr().out)
    assert moved
    assert not [columns for columns in moved if re.search(r"\b(_?items|position|quantity)#", columns)]
