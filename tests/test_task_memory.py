"""Tasks need little memory, also when their input comes in one piece."""

import json
import subprocess
import sys
from pathlib import Path

PRODUCT_SETS = """
order = F.col("id")
pairs = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.abs(F.xxhash64(order, i)) % 2000)
lines = spark.range(0, 40_000, 1, 1).select(F.lit(1).cast("long").alias("VendorNumber"), order.alias("PONumber"), F.explode(
    F.flatten(F.transform(pairs, lambda p: F.array(2 * p, 2 * p + 1)))).alias("Brand"))
assert planning.products_ordered_together(lines).count() == 2000
"""


def most_task_mb(scratch, job):
    """The most memory for sorting, hashing and trees that a task of ``job`` took, from Spark's event log."""
    Path(scratch, "events").mkdir()
    code = f"""
from pyspark.sql import functions as F
from vendorscope.plans import planning
from vendorscope.session import build_session
spark = build_session("local[2]", "task-memory", 4, {{"spark.eventLog.enabled": "true", "spark.eventLog.dir": "{scratch}/events",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false", "spark.checkpoint.dir": "{scratch}/work"}})
{job}
spark.stop()
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).parents[1])
    events = [json.loads(line) for f in Path(scratch, "events").iterdir() if f.is_file() for line in f.read_text().splitlines()]
    return max((e.get("Task Metrics") or {}).get("Peak Execution Memory", 0) for e in events if e["Event"] == "SparkListenerTaskEnd") / 1e6


def test_product_sets_need_no_tree_of_all_orders(scratch):
    assert most_task_mb(scratch, PRODUCT_SETS) < 150
